-- uses: ratio_inputs, supplied_ratios
SELECT ticker, year, nullif(round_even(COLUMNS(* EXCLUDE (ticker, year)) * 100, 0) / 100, 'nan')
FROM (
    SELECT ticker, year, parent_profit / shares AS eps, owners_equity / shares AS bvps,
        market_cap / parent_profit AS pe, market_cap / owners_equity AS pb, market_cap / net_revenue AS ps, ev_ebitda
    FROM ratio_inputs JOIN supplied_ratios USING (ticker, year)
)
