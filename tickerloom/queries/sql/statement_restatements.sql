-- uses: annual_response_values
SELECT n.ingest_seq, n.label, n.occurrence, n.year, n.ticker, n.report_type, n.previous_seq,
    o.value AS old_value, n.value AS new_value
FROM annual_response_values n
JOIN annual_response_values o
    ON o.ingest_seq = n.previous_seq AND o.label = n.label AND o.occurrence = n.occurrence AND o.year = n.year
WHERE o.value IS DISTINCT FROM n.value
