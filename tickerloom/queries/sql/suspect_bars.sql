-- uses: price_history
SELECT ticker, date, problem, open, high, low, close, volume
FROM (
    SELECT *, unnest([
        if(close IS NULL, 'missing_close', NULL),
        if(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0, 'not_positive', NULL),
        if(high < low, 'high_below_low', NULL),
        if(close > high OR close < low, 'close_outside_range', NULL),
        if(volume < 0, 'negative_volume', NULL)
    ]) AS problem
    FROM price_history
)
WHERE problem IS NOT NULL
