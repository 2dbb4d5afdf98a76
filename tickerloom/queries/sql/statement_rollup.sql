-- uses: flatten_statements, line_parents, line_ancestors, statement_hierarchy
WITH subtotals AS (
    SELECT DISTINCT ticker, report_type, parent AS position FROM line_parents WHERE parent IS NOT NULL
), sums AS (
    SELECT ticker, report_type, reached AS position, year, count(value) AS leaves, sum(value) AS leaf_sum
    FROM (FROM flatten_statements ANTI JOIN subtotals USING (ticker, report_type, position))
    JOIN line_ancestors USING (ticker, report_type, position)
    GROUP BY ticker, report_type, reached, year
)
SELECT ticker, report_type, position, year, value AS stated, coalesce(leaves, 0)::INT AS leaves, leaf_sum,
    abs(value - leaf_sum) <= 1 AS agrees
FROM flatten_statements
JOIN subtotals USING (ticker, report_type, position)
JOIN statement_hierarchy USING (ticker, report_type, position)
LEFT JOIN sums USING (ticker, report_type, position, year)
WHERE state <> 'circular'
