-- The first quote of each day since 2020 in each ticker's history document.
-- uses: history_quotes
SELECT ticker, date, open, high, low, close, volume
FROM history_quotes
WHERE date BETWEEN DATE '2020-01-01' AND DATE '2025-11-04'
QUALIFY position = min(position) OVER (PARTITION BY ticker, date)
