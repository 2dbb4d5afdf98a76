-- uses: company_tickers, loaded_tickers
SELECT loader, ticker, count(*) OVER (PARTITION BY loader) AS pending_count,
    (SELECT count(*) FROM loaded_tickers l WHERE l.loader = w.loader) AS loaded_count
FROM (SELECT unnest(['balance', 'income', 'cash_flow', 'ratio', 'price']) AS loader, ticker FROM company_tickers) w
ANTI JOIN loaded_tickers USING (loader, ticker)
