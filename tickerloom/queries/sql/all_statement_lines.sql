-- The template lines of every statement of every ticker, with their labels.
-- uses: conform_statements, income_lines
SELECT c.*, t.label FROM conform_statements c JOIN line_templates t USING (statement, ordinal)
UNION ALL BY NAME SELECT *, 'income' AS statement FROM income_lines
