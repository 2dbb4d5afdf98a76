-- Every line of every usable annual response.
-- uses: annual_responses
SELECT ticker, report_type, ingest_seq, previous_seq, newest, position,
    try_cast(line ->> 'id' AS INT) AS line_id, try_cast(line ->> 'parentID' AS INT) AS parent_id,
    regexp_replace(line ->> 'name', '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS label,
    replace(replace(line ->> 'values', chr(39), '"'), 'None', 'null') AS entries
FROM (SELECT *, unnest(elements) AS line, generate_subscripts(elements, 1)::INT AS position FROM annual_responses)
