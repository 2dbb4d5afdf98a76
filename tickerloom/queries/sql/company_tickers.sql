-- Each company once, in the spelling by which feeds are matched.
SELECT DISTINCT ticker
FROM (SELECT upper(regexp_replace(ticker, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS ticker FROM companies)
WHERE ticker <> ''
