-- uses: listed_tickers, stored_keys
WITH removed AS (
    SELECT ticker FROM companies
    WHERE upper(regexp_replace(ticker, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) NOT IN (FROM listed_tickers)
)
SELECT table_name, ticker, count(*) AS rows_before, count(*) FILTER (ticker NOT IN (FROM removed)) AS rows_after
FROM (
    SELECT table_name, ticker FROM stored_keys
    UNION ALL SELECT 'companies', ticker FROM companies
    UNION ALL SELECT 'daily_prices', ticker FROM daily_prices
)
WHERE ticker IS NOT NULL
GROUP BY table_name, ticker
