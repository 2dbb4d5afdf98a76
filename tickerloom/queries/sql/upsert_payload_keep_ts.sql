-- uses: quote_responses
SELECT ticker, arg_max(data, ingest_seq) AS data, arg_min(fetched_at, ingest_seq) AS inserted_at, count(*) AS versions
FROM quote_responses
WHERE usable AND ticker IS NOT NULL AND request = 'backfill'
GROUP BY ticker
