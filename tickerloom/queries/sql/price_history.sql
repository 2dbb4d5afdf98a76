SELECT ticker, date, if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high,
    if(isnan(low), NULL, low) AS low, if(isnan(close), NULL, close) AS close, volume,
    strftime(date, '%d-%m-%Y') AS date_text
FROM (
    SELECT * REPLACE (upper(regexp_replace(ticker, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS ticker),
        time::DATE AS date
    FROM price_feed
)
WHERE ticker <> '' AND date BETWEEN DATE '2019-01-01' AND DATE '2025-11-04'
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY ingest_seq DESC) = 1
