-- The tickers that each loader's target has.
SELECT DISTINCT loader, ticker
FROM (
    SELECT loader, upper(regexp_replace(ticker, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS ticker
    FROM (
        SELECT CASE WHEN statement LIKE 'cash%' THEN 'cash_flow' ELSE statement END AS loader, ticker
        FROM stored_statements
        UNION ALL SELECT 'ratio', ticker FROM stored_ratios
        UNION ALL SELECT 'price', ticker FROM daily_prices
    )
)
WHERE ticker <> ''
