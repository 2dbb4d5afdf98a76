SELECT DISTINCT ingest_seq, ticker, report_type, fetched_at, status, length(data)::INT AS data_chars,
    CASE WHEN json_valid(data) THEN CASE WHEN json_type(data) = 'ARRAY' THEN json_array_length(data)::INT END END
        AS line_count
FROM statement_payloads
WHERE report_type IN (1, 3, 4)
