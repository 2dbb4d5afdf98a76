-- uses: quarter_grid, statement_responses
SELECT ticker, year, quarter, ingest_seq IS NOT NULL AS answered, status, data
FROM quarter_grid
LEFT JOIN (FROM statement_responses WHERE report_type = 2) USING (ticker, year, quarter)
QUALIFY row_number() OVER (PARTITION BY ticker, year, quarter ORDER BY ingest_seq DESC) = 1
