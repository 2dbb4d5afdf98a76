-- uses: typed_quotes, company_tickers
WITH bars AS (
    SELECT ticker, date, open, high, close, catch_up_volume AS volume
    FROM typed_quotes SEMI JOIN company_tickers USING (ticker)
    WHERE request = 'catch_up'
        AND date BETWEEN (SELECT max(date) FROM daily_prices HAVING max(date) < DATE '2025-11-04') AND DATE '2025-11-04'
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY ingest_seq DESC, position DESC) = 1
)
SELECT ticker, date, b.open, b.high, s.low, b.close, b.volume, if(s.ticker IS NULL, 'inserted', 'updated') AS action
FROM bars b LEFT JOIN daily_prices s USING (ticker, date)
UNION ALL BY NAME SELECT *, 'kept' AS action FROM daily_prices ANTI JOIN bars USING (ticker, date)
