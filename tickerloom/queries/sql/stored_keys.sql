-- The key of every row of the five annual tables, as stored.
SELECT statement AS table_name, row_seq, ticker, year FROM stored_statements
UNION ALL SELECT 'ratio', row_seq, ticker, year FROM stored_ratios
