-- uses: ratio_inputs, supplied_ratios
SELECT ticker, year, nullif(round_even(COLUMNS(* EXCLUDE (ticker, year)) * 100, 0) / 100, 'nan')
FROM (
    SELECT ticker, year, current_ratio, (current_assets - inventory) / current_liabilities AS quick_ratio,
        ebit / interest AS interest_coverage_ratio
    FROM ratio_inputs JOIN supplied_ratios USING (ticker, year)
)
