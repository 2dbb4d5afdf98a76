-- uses: ratio_inputs, supplied_ratios, average_balances
SELECT ticker, year,
    round_even(dso * 100, 0) / 100 AS days_sales_outstanding,
    round_even(dio * 100, 0) / 100 AS days_inventory_outstanding,
    round_even(inventory_turnover * 100, 0) / 100 AS inventory_turnover,
    round_even(asset_turnover * 100, 0) / 100 AS total_asset_turnover,
    coalesce(payable_days, if(reported, 0, NULL)) AS days_payable_outstanding,
    coalesce(round_even(turnover * 100, 0) / 100, if(reported, 0, NULL)) AS payable_turnover,
    if(has_inventory_days, round_even(coalesce(nullif(dio + dso - payable_days, 'nan'), 0), 0), NULL)
        AS cash_conversion_cycle
FROM (
    SELECT *, nullif(0 - cogs / avg_payables, 'nan') AS turnover,
        round_even(365 / turnover * 100, 0) / 100 AS payable_days
    FROM ratio_inputs JOIN supplied_ratios USING (ticker, year) LEFT JOIN average_balances USING (ticker, year)
)
