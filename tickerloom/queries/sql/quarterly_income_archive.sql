-- uses: archivable_quarters, company_tickers
SELECT ticker, year, quarter, data, fetched_at AS inserted_at
FROM archivable_quarters SEMI JOIN company_tickers USING (ticker)
