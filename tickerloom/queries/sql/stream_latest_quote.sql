-- uses: flatten_quotes
SELECT ticker, date, close, volume, lag(date) OVER polled AS previous_date, lag(close) OVER polled AS previous_close
FROM (
    FROM flatten_quotes WHERE request = 'today' AND position = 1 AND close IS NOT NULL
    QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY ticker, date)
)
WINDOW polled AS (PARTITION BY ticker ORDER BY date)
QUALIFY lead(date) OVER polled IS NULL
