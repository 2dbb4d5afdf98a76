-- The balance items that ratios use, per ticker and year.
-- uses: conform_statements
PIVOT (FROM conform_statements WHERE statement = 'balance')
ON item IN ('charter_capital', 'owners_equity', 'total_assets', 'current_assets', 'inventory', 'current_liabilities',
    'total_equity', 'payables', 'st_debt', 'current_lt_debt', 'lt_debt', 'convertible_bonds')
USING max(value) GROUP BY ticker, year
