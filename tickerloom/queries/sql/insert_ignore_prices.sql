-- uses: flatten_quotes, company_tickers
SELECT ticker, date, open, high, low, close, volume, true AS added
FROM flatten_quotes SEMI JOIN company_tickers USING (ticker) ANTI JOIN daily_prices USING (ticker, date)
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY ingest_seq, position) = 1
UNION ALL BY NAME SELECT *, false AS added FROM daily_prices
