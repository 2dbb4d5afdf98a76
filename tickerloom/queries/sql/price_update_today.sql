-- uses: complete_polls, company_tickers
SELECT ticker, date,
    first(open ORDER BY ingest_seq NULLS FIRST) AS open, first(high ORDER BY ingest_seq NULLS FIRST) AS high,
    first(low ORDER BY ingest_seq NULLS FIRST) AS low, last(close ORDER BY ingest_seq NULLS FIRST) AS close,
    last(volume ORDER BY ingest_seq NULLS FIRST) AS volume, count(ingest_seq) AS polls
FROM (FROM daily_prices UNION ALL BY NAME FROM complete_polls SEMI JOIN company_tickers USING (ticker))
GROUP BY ticker, date
