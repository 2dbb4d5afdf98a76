-- The typed quotes of each ticker's newest usable backfill response.
-- uses: typed_quotes, quote_responses
SELECT * FROM typed_quotes
WHERE ingest_seq IN (SELECT max(ingest_seq) FROM quote_responses WHERE usable AND request = 'backfill' GROUP BY ticker)
