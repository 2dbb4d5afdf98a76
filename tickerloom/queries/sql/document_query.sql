-- uses: upsert_payload_keep_ts, upsert_quarterly_touch, json_kinds
WITH elements AS (
    SELECT ticker, year, quarter, unnest(list) AS element, generate_subscripts(list, 1)::INT AS position
    FROM (
        SELECT ticker, 0 AS year, 0 AS quarter, json_extract(data, '$[*]') AS list FROM upsert_payload_keep_ts
        UNION ALL SELECT ticker, year, quarter, json_extract(data, '$[*]') FROM upsert_quarterly_touch
    )
), asked AS (
    -- A quoted number keeps its quotes as JSON text, and so is no number.
    SELECT 'heavy_days' AS question, *, unnest(['date', 'priceClose', 'totalVolume']) AS path FROM elements
    WHERE quarter = 0 AND try_cast((element -> '$.totalVolume')::VARCHAR AS DOUBLE) >= 100000
    UNION ALL SELECT 'noted', *, unnest(['date', 'note']) FROM elements WHERE quarter = 0 AND json_exists(element, '$.note')
    UNION ALL SELECT 'losses', *, unnest(['name', 'values[0].value']) FROM elements
    WHERE quarter > 0 AND try_cast((element -> '$.values[0].value')::VARCHAR AS DOUBLE) < 0
        AND (element ->> '$.name') = (SELECT label FROM line_templates WHERE statement = 'income' AND item = 'parent_profit')
)
SELECT question, ticker, year, quarter, position, path, coalesce(kind, 'absent') AS kind,
    if(kind = 'number', try_cast(text AS DOUBLE), NULL) AS number_value, if(kind = 'string', text, NULL) AS text_value
FROM (SELECT *, json_type(element, '$.' || path) AS json_type, element ->> ('$.' || path) AS text FROM asked)
LEFT JOIN json_kinds USING (json_type)
