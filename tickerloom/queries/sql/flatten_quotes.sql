-- uses: typed_quotes
SELECT ingest_seq, position, ticker, request, date, open, high, low, close, volume FROM typed_quotes
