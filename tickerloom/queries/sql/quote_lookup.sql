-- uses: landed_quotes
SELECT ticker, ingest_seq, position, quote ->> 'date' AS date_text, quote ->> 'priceLow' AS low_text,
    quote ->> 'priceHigh' AS high_text, quote ->> 'priceOpen' AS open_text
FROM landed_quotes
WHERE split_part(quote ->> 'date', 'T', 1) = '2024-12-05'
