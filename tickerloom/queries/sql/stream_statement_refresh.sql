-- uses: conform_statements, annual_responses
SELECT c.*, r.ingest_seq
FROM conform_statements c
JOIN annual_responses r ON r.newest AND r.ticker = c.ticker
    AND r.report_type = CASE c.statement WHEN 'balance' THEN 1 WHEN 'cash_direct' THEN 3 ELSE 4 END
