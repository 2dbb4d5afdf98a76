-- uses: sound_bars, clean_ratio_cells
WITH prices AS (
    SELECT ticker, year(date) AS year, arg_max(close, date) AS price FROM sound_bars WHERE month(date) <= 6 GROUP BY ALL
), placed AS (
    SELECT ratio, c.year, sold.price / bought.price AS factor, avg(sold.price / bought.price) OVER peers AS overall,
        (1 + 5 * (rank() OVER (peers ORDER BY value) - 1) // count(*) OVER peers)::INT AS fifth
    FROM clean_ratio_cells c
    JOIN prices bought ON bought.ticker = c.ticker AND bought.year = c.year + 1
    JOIN prices sold ON sold.ticker = c.ticker AND sold.year = c.year + 2
    WHERE value IS NOT NULL
    WINDOW peers AS (PARTITION BY ratio, c.year)
)
SELECT ratio, year, fifth, count(*) AS tickers, avg(factor) AS mean_factor, median(factor) AS median_factor,
    avg(factor) / max(overall) AS relative_factor
FROM placed
GROUP BY ratio, year, fifth
