-- uses: statement_responses, quote_responses
WITH classified AS (
    SELECT feed, ingest_seq, ticker, asked,
        CASE WHEN ticker IS NULL THEN 'no_ticker' WHEN status IS NULL THEN 'no_answer'
            WHEN status <> 200 THEN 'http_error' WHEN json_valid(data) IS NOT TRUE THEN 'malformed'
            WHEN elements IS NULL THEN 'not_array' WHEN len(elements) = 0 THEN 'empty' END AS reason
    FROM (
        SELECT *, 'statements' AS feed, [report_type, year, quarter]::VARCHAR AS asked FROM statement_responses
        UNION ALL BY NAME SELECT *, 'quotes' AS feed, request || ' ' || end_date AS asked FROM quote_responses
    )
)
SELECT feed, ingest_seq, ticker, reason,
    EXISTS (FROM classified g WHERE g.reason IS NULL AND g.feed = f.feed AND g.ticker = f.ticker AND g.asked = f.asked
        AND g.ingest_seq > f.ingest_seq) AS recovered
FROM classified f
WHERE reason IS NOT NULL
