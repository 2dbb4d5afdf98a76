-- The key of every row of the five annual tables, after cleaning.
-- uses: clean_statements, surviving_ratios
SELECT statement AS table_name, ticker, year FROM clean_statements
UNION ALL SELECT 'ratio', ticker, year FROM surviving_ratios
