-- uses: listed_tickers
WITH incoming AS (
    SELECT ticker, organ_name AS company_name, icb_name3 AS industry_name
    FROM (SELECT *, upper(regexp_replace(symbol, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS ticker FROM listing)
    SEMI JOIN listed_tickers USING (ticker)
    WHERE ticker <> '' AND (com_type_code IN ('CK', 'NH', 'BH')) IS NOT TRUE
        AND (length(ticker) > 10 OR length(organ_name) > 300 OR length(icb_name3) > 200) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ingest_seq DESC) = 1
)
SELECT *, CASE WHEN ticker IN (SELECT ticker FROM companies) THEN 'updated' ELSE 'inserted' END AS action FROM incoming
UNION ALL SELECT *, 'kept' FROM companies ANTI JOIN incoming USING (ticker)
