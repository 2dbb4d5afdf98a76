-- uses: ratio_inputs
SELECT ticker, year, nullif(round_even(COLUMNS(* EXCLUDE (ticker, year)) * 100, 0) / 100, 'nan')
FROM (
    SELECT ticker, year,
        round_even(cfo / net_revenue * 10000, 0) / 10000 * 100 AS operating_cash_flow_to_revenue_ratio,
        round_even(cfo / total_assets * 10000, 0) / 10000 * 100 AS operating_cash_flow_to_total_assets_ratio,
        round_even(cfo / owners_equity * 10000, 0) / 10000 * 100 AS operating_cash_flow_to_equity_ratio,
        cfo / shares AS operating_cash_flow_per_share
    FROM ratio_inputs
)
