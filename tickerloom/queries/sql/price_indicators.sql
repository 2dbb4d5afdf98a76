WITH RECURSIVE closes AS MATERIALIZED (
    SELECT ticker, date, close, row_number() OVER days AS n, close - lag(close) OVER days AS rise,
        if(n >= 20, avg(close) OVER (days ROWS 19 PRECEDING), NULL) AS sma_20,
        if(n >= 200, avg(close) OVER (days ROWS 199 PRECEDING), NULL) AS sma_200,
        max(close) OVER (days RANGE INTERVAL 363 DAYS PRECEDING) AS high_52w,
        min(close) OVER (days RANGE INTERVAL 363 DAYS PRECEDING) AS low_52w
    FROM daily_prices
    WHERE isfinite(close) AND close > 0
    WINDOW days AS (PARTITION BY ticker ORDER BY date)
), smoothed AS (
    SELECT ticker, n, close AS ema_12, close AS ema_26, 0::DOUBLE AS gain, 0::DOUBLE AS loss FROM closes WHERE n = 1
    UNION ALL
    SELECT c.ticker, c.n, ema_12 + (close - ema_12) * 2 / 13, ema_26 + (close - ema_26) * 2 / 27,
        (if(c.n <= 15, 14, 13) * gain + greatest(rise, 0)) / 14, (if(c.n <= 15, 14, 13) * loss + greatest(-rise, 0)) / 14
    FROM smoothed AS s JOIN closes AS c ON c.ticker = s.ticker AND c.n = s.n + 1
)
SELECT ticker, date, close, sma_20, sma_200, ema_12, ema_26,
    if(n >= 15 AND gain + loss > 0, 100 * gain / (gain + loss), NULL) AS rsi_14, high_52w, low_52w
FROM closes JOIN smoothed USING (ticker, n)
