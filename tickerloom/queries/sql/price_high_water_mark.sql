SELECT ticker, last_date, mark, (mark - last_date)::INT AS days_behind,
    CASE WHEN last_date IS NULL THEN 'empty' WHEN last_date >= DATE '2025-11-04' THEN 'current'
        WHEN last_date < mark THEN 'lagging' ELSE 'due' END AS state
FROM (
    SELECT ticker, (SELECT max(date) FROM daily_prices p WHERE p.ticker = c.ticker) AS last_date,
        (SELECT max(date) FROM daily_prices) AS mark
    FROM companies c
)
