-- Every usable annual response, with the one before it and whether it is the newest.
-- uses: statement_responses
SELECT ticker, report_type, ingest_seq, elements,
    lag(ingest_seq) OVER landed AS previous_seq, lead(ingest_seq) OVER landed IS NULL AS newest
FROM statement_responses
WHERE usable AND ticker IS NOT NULL AND report_type IN (1, 3, 4) AND quarter = 0
WINDOW landed AS (PARTITION BY ticker, report_type ORDER BY ingest_seq)
