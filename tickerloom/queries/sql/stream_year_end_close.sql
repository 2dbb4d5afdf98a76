-- uses: price_history
SELECT ticker, year(date)::INT AS year, date, close, year(date) < last_year AS finished
FROM (SELECT *, max(year(date)) OVER (PARTITION BY ticker) AS last_year FROM price_history)
WHERE close IS NOT NULL
QUALIFY date = max(date) OVER (PARTITION BY ticker, year(date))
