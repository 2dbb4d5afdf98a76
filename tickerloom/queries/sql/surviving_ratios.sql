-- The stored ratio rows that cleaning keeps, with clean keys and their values as stored.
SELECT *
FROM (
    SELECT * REPLACE (upper(trim(ticker, ' ')) AS ticker, try_cast(year AS INT) AS year)
    FROM stored_ratios
    WHERE regexp_full_match(year, ' *[0-9]+ *')
)
WHERE year BETWEEN 2019 AND 2025
QUALIFY ticker IS NULL OR row_seq = max(row_seq) OVER (PARTITION BY ticker, year)
