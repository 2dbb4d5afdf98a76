-- uses: quote_responses, typed_quotes
SELECT ticker, date, open, high, low, close, volume, ingest_seq
FROM typed_quotes
WHERE date BETWEEN DATE '2025-10-24' AND DATE '2025-11-04' AND ingest_seq IN (
    SELECT max(ingest_seq) FROM quote_responses
    WHERE end_date >= DATE '2025-10-24' AND start_date <= DATE '2025-11-04'
    GROUP BY ticker, start_date, end_date
)
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY ingest_seq DESC, position DESC) = 1
