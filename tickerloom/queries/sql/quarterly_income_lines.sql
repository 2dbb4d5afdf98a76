-- Every income line of every archived quarter.
-- uses: quarterly_income_archive
WITH entries AS (
    SELECT ticker, year, quarter, regexp_replace(line ->> 'name', '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS label,
        unnest(json_extract(line, '$.values[*]')) AS entry
    FROM (SELECT *, unnest(json_extract(data, '$[*]')) AS line FROM quarterly_income_archive)
), means AS (
    SELECT ticker, year, quarter, label, avg(try_cast(entry ->> 'value' AS DOUBLE)) AS value
    FROM entries
    WHERE try_cast(entry ->> 'year' AS INT) = year AND try_cast(entry ->> 'quarter' AS INT) = quarter
    GROUP BY ALL
)
SELECT ticker, year, quarter, item, value
FROM (SELECT ticker, year, quarter, 'income' AS statement FROM quarterly_income_archive)
JOIN line_templates USING (statement)
LEFT JOIN means USING (ticker, year, quarter, label)
