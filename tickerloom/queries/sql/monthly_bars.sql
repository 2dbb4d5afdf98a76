-- uses: price_history
WITH resampled AS (
    SELECT ticker, date_trunc('month', date)::DATE AS month, arg_min(open, date) AS open, max(high) AS high,
        min(low) AS low, arg_max(close, date) AS close, sum(volume)::BIGINT AS volume, count(*)::INT AS days
    FROM price_history
    GROUP BY ALL
)
SELECT m.*, if(b.close > 0, m.close / b.close, NULL) AS close_factor
FROM resampled m LEFT JOIN resampled b ON b.ticker = m.ticker AND b.month = m.month - INTERVAL 1 MONTH
