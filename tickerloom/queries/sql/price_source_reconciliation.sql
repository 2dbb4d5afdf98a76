-- uses: price_history
SELECT ticker, year(date)::INT AS year,
    count(*) FILTER (s.ticker = f.ticker AND s.close IS NOT DISTINCT FROM f.close) AS same_close,
    count(*) FILTER (s.ticker = f.ticker AND s.close IS DISTINCT FROM f.close) AS other_close,
    count(*) FILTER (f.ticker IS NULL) AS only_stored, count(*) FILTER (s.ticker IS NULL) AS only_feed,
    max(abs(s.close - f.close)) AS max_gap
FROM (SELECT ticker, date, if(isnan(close), NULL, close) AS close FROM daily_prices) s
FULL JOIN (
    FROM price_history
    WHERE ticker IN (SELECT ticker FROM daily_prices)
        AND date BETWEEN (SELECT min(date) FROM daily_prices) AND (SELECT max(date) FROM daily_prices)
) f USING (ticker, date)
GROUP BY ALL
