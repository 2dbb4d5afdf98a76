-- uses: stored_keys
SELECT table_name, ticker, period, count(*) AS row_count,
    CASE WHEN ticker IS NULL OR period IS NULL THEN 'null_key' ELSE 'duplicate' END AS problem
FROM (
    SELECT table_name, ticker, year AS period FROM stored_keys
    UNION ALL SELECT 'price_feed', ticker, strftime(time, '%Y-%m-%d') FROM price_feed
)
GROUP BY table_name, ticker, period
HAVING ticker IS NULL OR period IS NULL OR count(*) > 1
