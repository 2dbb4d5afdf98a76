-- uses: price_history
WITH neighbours AS (
    SELECT ticker, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS earlier, date AS later FROM daily_prices
), gaps AS (
    SELECT ticker, min(date) AS first_missing, max(date) AS last_missing, count(*)::INT AS missing_days
    FROM neighbours JOIN (SELECT DISTINCT date FROM daily_prices) ON date > earlier AND date < later
    GROUP BY ticker, earlier
)
SELECT g.*, count(h.date) AS feed_bars
FROM gaps g LEFT JOIN price_history h ON h.ticker = g.ticker AND h.date BETWEEN first_missing AND last_missing
GROUP BY ALL
