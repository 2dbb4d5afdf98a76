-- The mean of each metric that the vendor has a value for, per ticker and year.
SELECT ticker, year, metric, avg(amount) AS value
FROM (
    SELECT DISTINCT * REPLACE (upper(regexp_replace(ticker, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS ticker)
    FROM vendor_ratios
)
UNPIVOT (amount FOR metric IN (COLUMNS(* EXCLUDE (ingest_seq, ticker, year, period))))
WHERE ticker <> '' AND year IS NOT NULL AND NOT isnan(amount)
GROUP BY ALL
