-- Every line of the newest annual responses, with the position of its parent.
-- uses: annual_response_lines
SELECT c.ticker, c.report_type, c.position, c.line_id, nullif(c.parent_id, -1) AS parent_id, min(p.position) AS parent
FROM annual_response_lines c
LEFT JOIN annual_response_lines p ON p.ingest_seq = c.ingest_seq AND p.line_id = nullif(c.parent_id, -1)
WHERE c.newest
GROUP BY ALL
