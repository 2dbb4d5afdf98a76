-- The tickers of the two main exchanges.
SELECT DISTINCT upper(regexp_replace(symbol, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS ticker
FROM exchange_members
WHERE symbol IS NOT NULL AND exchange IN ('HOSE', 'HNX')
