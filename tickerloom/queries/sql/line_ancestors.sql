-- Every line with itself and each line above it, until the chain ends or comes back to a line that it has visited.
-- uses: line_parents
WITH RECURSIVE walk AS (
    SELECT ticker, report_type, position, position AS reached, parent, parent_id, [position] AS visited
    FROM line_parents
    UNION ALL
    SELECT w.ticker, w.report_type, w.position, p.position, p.parent, p.parent_id, list_append(w.visited, p.position)
    FROM walk w
    JOIN line_parents p ON p.ticker = w.ticker AND p.report_type = w.report_type AND p.position = w.parent
    WHERE NOT list_contains(w.visited, p.position)
)
SELECT * EXCLUDE (visited), (len(visited) - 1)::INT AS steps FROM walk
