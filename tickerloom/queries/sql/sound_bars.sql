-- The plausible bars, each with the number of its trading day.
-- uses: price_history, suspect_bars
SELECT ticker, date, close, dense_rank() OVER (ORDER BY date) AS day
FROM price_history ANTI JOIN suspect_bars USING (ticker, date)
WHERE isfinite(close)
