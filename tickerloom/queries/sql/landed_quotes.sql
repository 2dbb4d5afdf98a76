-- Every element of every usable quote response.
-- uses: quote_responses
SELECT ingest_seq, ticker, request, unnest(elements) AS quote, generate_subscripts(elements, 1)::INT AS position
FROM quote_responses
WHERE usable AND ticker IS NOT NULL
