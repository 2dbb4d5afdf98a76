-- uses: company_tickers, statement_responses
SELECT ticker, report_type, ingest_seq IS NOT NULL AS answered, status, data
FROM (SELECT ticker, unnest([1, 3, 4]) AS report_type FROM company_tickers)
LEFT JOIN (FROM statement_responses WHERE year = 2025 AND quarter = 0) USING (ticker, report_type)
QUALIFY row_number() OVER (PARTITION BY ticker, report_type ORDER BY ingest_seq DESC) = 1
