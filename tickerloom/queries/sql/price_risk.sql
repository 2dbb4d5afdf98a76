-- uses: sound_bars
WITH moves AS (
    SELECT b.*, year(b.date)::INT AS year, ln(b.close / before.close) AS move
    FROM sound_bars b LEFT JOIN sound_bars before ON before.ticker = b.ticker AND before.day = b.day - 1
), compared AS (
    SELECT *, avg(move) OVER (PARTITION BY date) AS market,
        close / max(close) OVER (PARTITION BY ticker, year ORDER BY date) AS of_peak
    FROM moves
)
SELECT ticker, year, count(move) AS observations,
    if(count(move) >= 20, stddev_samp(move) * sqrt(252), NULL) AS volatility,
    if(count(move) >= 20 AND var_samp(market) FILTER (move IS NOT NULL) >= 1e-18, regr_slope(move, market), NULL) AS beta,
    min(of_peak) AS trough_factor
FROM compared
GROUP BY ticker, year
