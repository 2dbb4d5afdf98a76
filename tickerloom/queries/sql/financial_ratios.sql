-- uses: valuation_ratios, profitability_ratios, growth_ratios, liquidity_ratios, efficiency_ratios
-- uses: leverage_ratios, cash_flow_ratios
SELECT *
FROM valuation_ratios
JOIN profitability_ratios USING (ticker, year)
JOIN growth_ratios USING (ticker, year)
JOIN liquidity_ratios USING (ticker, year)
JOIN efficiency_ratios USING (ticker, year)
JOIN leverage_ratios USING (ticker, year)
JOIN cash_flow_ratios USING (ticker, year)
