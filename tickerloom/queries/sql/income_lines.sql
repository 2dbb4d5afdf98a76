WITH newest AS (
    SELECT *
    FROM (
        SELECT * REPLACE (upper(regexp_replace(ticker, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS ticker)
        FROM income_wide
    )
    WHERE ticker <> '' AND year BETWEEN 2019 AND 2024
    QUALIFY row_number() OVER (PARTITION BY ticker, year ORDER BY ingest_seq DESC) = 1
), melted AS (
    FROM newest UNPIVOT INCLUDE NULLS (amount FOR source_column IN (COLUMNS(* EXCLUDE (ingest_seq, ticker, year))))
)
SELECT ticker, year, ordinal, item, label, nullif(amount, 'nan') AS value
FROM melted JOIN line_templates USING (source_column)
WHERE statement = 'income'
