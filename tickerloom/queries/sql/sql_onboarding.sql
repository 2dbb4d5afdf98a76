-- uses: upsert_quarterly_touch, price_history
WITH stripped AS (
    SELECT ingest_seq, regexp_replace(COLUMNS('symbol|organ_name|icb_name3'), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
    FROM listing
), candidates AS (
    SELECT upper(symbol) AS ticker, organ_name, icb_name3,
        (length(ticker) > 10 OR length(organ_name) > 300 OR length(icb_name3) > 200) IS NOT TRUE AS stored
    FROM stripped
    WHERE ticker <> '' AND ticker NOT IN (SELECT ticker FROM companies)
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ingest_seq DESC) = 1
)
SELECT ticker, stored, NOT bool_and(stored) OVER () AS retried, if(stored, organ_name, NULL) AS company_name,
    if(stored, icb_name3, NULL) AS industry_name, if(stored, coalesce(archived, 0), 0) AS quarters,
    quarters AS stamped, if(stored, coalesce(priced, 0), 0) AS bars
FROM candidates
LEFT JOIN (SELECT ticker, count(*) AS archived FROM upsert_quarterly_touch GROUP BY ticker) USING (ticker)
LEFT JOIN (SELECT ticker, count(*) AS priced FROM price_history GROUP BY ticker) USING (ticker)
