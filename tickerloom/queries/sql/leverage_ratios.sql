-- uses: ratio_inputs, supplied_ratios
SELECT ticker, year, nullif(round_even(COLUMNS(* EXCLUDE (ticker, year)) * 100, 0) / 100, 'nan')
FROM (
    SELECT ticker, year, debt_to_equity * 100 AS debt_to_equity_ratio, debt / total_assets * 100 AS debt_to_assets_ratio
    FROM ratio_inputs JOIN supplied_ratios USING (ticker, year)
)
