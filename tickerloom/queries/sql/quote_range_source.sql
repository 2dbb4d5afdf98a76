-- uses: company_tickers, quote_responses
SELECT ticker, ingest_seq IS NOT NULL AS answered, status, data
FROM company_tickers
LEFT JOIN (FROM quote_responses WHERE start_date = DATE '2025-10-24' AND end_date = DATE '2025-11-04') USING (ticker)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ingest_seq DESC) = 1
