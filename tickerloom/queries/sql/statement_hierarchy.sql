-- uses: line_parents, line_ancestors
SELECT ticker, report_type, position, line_id,
    CASE WHEN e.reached IS NULL THEN 'circular' WHEN e.parent_id IS NULL THEN 'rooted' ELSE 'broken' END AS state,
    e.reached AS top_position, e.steps AS depth
FROM line_parents
LEFT JOIN (FROM line_ancestors WHERE parent IS NULL) e USING (ticker, report_type, position)
