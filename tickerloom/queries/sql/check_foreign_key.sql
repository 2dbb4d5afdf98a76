-- uses: stored_keys
SELECT table_name, ticker, count(*) AS row_count,
    upper(regexp_replace(ticker, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
        IN (SELECT upper(regexp_replace(ticker, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) FROM companies) AS fixable
FROM (
    SELECT table_name, ticker FROM stored_keys
    UNION ALL SELECT 'statement_payloads', ticker FROM statement_payloads
    UNION ALL SELECT 'quote_payloads', ticker FROM quote_payloads
    UNION ALL SELECT 'price_feed', ticker FROM price_feed
)
WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM companies)
GROUP BY table_name, ticker
