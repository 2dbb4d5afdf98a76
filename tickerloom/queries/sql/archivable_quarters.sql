-- The last response per quarter, for all tickers of which no such response is unanswered or malformed.
-- uses: statement_responses
SELECT *
FROM (
    FROM statement_responses
    WHERE report_type = 2 AND ticker IS NOT NULL AND year BETWEEN 2020 AND 2025 AND quarter BETWEEN 1 AND 4
    QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY ticker, year, quarter)
)
QUALIFY usable
    AND NOT bool_or(status IS NULL OR status = 200 AND json_valid(data) IS NOT TRUE) OVER (PARTITION BY ticker)
