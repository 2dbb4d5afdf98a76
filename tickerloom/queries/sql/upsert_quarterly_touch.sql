-- uses: statement_responses
SELECT ticker, year, quarter, data, fetched_at AS inserted_at,
    CASE WHEN NOT in_batch THEN 'kept' WHEN bool_and(in_batch) OVER same_quarter THEN 'inserted' ELSE 'updated' END
        AS action
FROM (SELECT *, fetched_at >= TIMESTAMP '2025-10-24' AS in_batch FROM statement_responses)
WHERE report_type = 2 AND usable AND ticker IS NOT NULL AND year BETWEEN 2019 AND 2025 AND quarter BETWEEN 1 AND 4
WINDOW same_quarter AS (PARTITION BY ticker, year, quarter)
QUALIFY row_number() OVER (same_quarter ORDER BY in_batch DESC, ingest_seq DESC) = 1
