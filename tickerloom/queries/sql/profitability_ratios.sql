-- uses: ratio_inputs, supplied_ratios, average_balances
SELECT ticker, year,
    nullif(round_even(ebit / net_revenue * 100 * 100, 0) / 100, 'nan') AS ebit_margin,
    round_even(gross_margin * 100 * 100, 0) / 100 AS gross_margin,
    round_even(net_margin * 100 * 100, 0) / 100 AS net_margin,
    coalesce(nullif(round_even(COLUMNS('^ro(aa|ea|ce)$') * 10000, 0) / 10000, 'nan'), if(reported, 0, NULL)) * 100
FROM (
    SELECT *, net_profit / avg_total_assets AS roaa, parent_profit / avg_total_equity AS roea,
        ebit / (avg_total_assets - avg_current_liabilities) AS roce
    FROM ratio_inputs JOIN supplied_ratios USING (ticker, year) LEFT JOIN average_balances USING (ticker, year)
)
