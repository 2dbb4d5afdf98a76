-- uses: flatten_quotes, company_tickers
SELECT ticker, date, open, high, low, close, volume, ingest_seq
FROM (FROM daily_prices UNION ALL BY NAME FROM flatten_quotes SEMI JOIN company_tickers USING (ticker))
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY ingest_seq DESC NULLS LAST, position DESC) = 1
