-- The value per year of every named line of every usable annual response.
-- uses: annual_response_lines
SELECT ticker, report_type, ingest_seq, previous_seq, newest, position, label, occurrence,
    try_cast(entry ->> 'year' AS INT) AS year, avg(try_cast(entry ->> 'value' AS DOUBLE)) AS value
FROM (
    SELECT *, unnest(CASE WHEN json_valid(entries) THEN json_extract(entries, '$[*]') END) AS entry
    FROM (
        SELECT *, (row_number() OVER (PARTITION BY ingest_seq, label ORDER BY position) - 1)::INT AS occurrence
        FROM annual_response_lines
        WHERE label IS NOT NULL
    )
)
WHERE try_cast(entry ->> 'year' AS INT) IS NOT NULL
GROUP BY ALL
