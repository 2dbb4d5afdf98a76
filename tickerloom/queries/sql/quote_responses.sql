-- Each quote response once, with a normal ticker (null if blank) and its elements if the body is an array.
SELECT * REPLACE (nullif(upper(regexp_replace(ticker, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '') AS ticker),
    CASE WHEN json_valid(data) THEN CASE WHEN json_type(data) = 'ARRAY' THEN json_extract(data, '$[*]') END END
        AS elements,
    coalesce(status = 200 AND len(elements) > 0, false) AS usable
FROM (SELECT DISTINCT * FROM quote_payloads)
