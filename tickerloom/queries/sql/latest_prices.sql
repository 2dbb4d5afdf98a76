SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY date DESC)::INT AS position, date, open
FROM daily_prices
QUALIFY position <= 2000
