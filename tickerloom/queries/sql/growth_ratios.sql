-- uses: supplied_ratios, income_figures
WITH filled AS (
    SELECT ticker, year, last_value(net_revenue IGNORE NULLS) OVER so_far AS revenue,
        last_value(parent_profit IGNORE NULLS) OVER so_far AS profit
    FROM income_figures
    WINDOW so_far AS (PARTITION BY ticker ORDER BY year)
), changes AS (
    SELECT ticker, year, coalesce(nullif(revenue / lag(revenue) OVER so_far - 1, 'nan'), 0) AS revenue,
        coalesce(nullif(profit / lag(profit) OVER so_far - 1, 'nan'), 0) AS profit
    FROM filled
    WINDOW so_far AS (PARTITION BY ticker ORDER BY year)
)
SELECT ticker, year, round_even(revenue * 100 * 100, 0) / 100 AS revenue_growth,
    round_even(profit * 100 * 100, 0) / 100 AS net_income_growth
FROM supplied_ratios LEFT JOIN changes USING (ticker, year)
