-- uses: company_tickers, statement_responses
SELECT ticker, year::INT AS year, quarter::INT AS quarter, count(ingest_seq) AS attempts,
    CASE WHEN bool_or(usable) THEN 'available' WHEN count(ingest_seq) > 0 THEN 'unavailable' ELSE 'not_asked' END
        AS state
FROM (
    SELECT *, unnest(range(1, 5)) AS quarter
    FROM (SELECT ticker, unnest(range(2020, 2026)) AS year FROM company_tickers)
)
LEFT JOIN (FROM statement_responses WHERE report_type = 2) USING (ticker, year, quarter)
GROUP BY ALL
