-- The income items that ratios use, per ticker and year.
-- uses: income_lines
PIVOT income_lines
ON item IN ('net_revenue', 'cogs', 'pretax_profit', 'net_profit', 'parent_profit', 'interest_expense')
USING max(value) GROUP BY ticker, year
