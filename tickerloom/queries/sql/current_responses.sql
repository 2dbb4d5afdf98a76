-- uses: statement_responses
SELECT ticker, report_type, max(ingest_seq) FILTER (usable) AS ingest_seq,
    (arg_max(len(elements), ingest_seq) FILTER (usable))::INT AS lines, NOT arg_max(usable, ingest_seq) AS fell_back
FROM statement_responses
WHERE status = 200 AND ticker IS NOT NULL AND report_type IN (1, 3, 4) AND quarter = 0
GROUP BY ticker, report_type
HAVING bool_or(usable)
