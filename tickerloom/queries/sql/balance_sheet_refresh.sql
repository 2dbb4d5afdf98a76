-- uses: conform_statements, company_tickers
WITH fresh AS (
    SELECT ticker, year::VARCHAR AS year, list(value ORDER BY ordinal) AS amounts
    FROM conform_statements SEMI JOIN company_tickers USING (ticker)
    WHERE statement = 'balance'
    GROUP BY ALL
)
SELECT *, 'feed' AS origin FROM fresh
UNION ALL
SELECT ticker, year, amounts, 'stored'
FROM stored_statements s
ANTI JOIN fresh ON fresh.ticker = upper(regexp_replace(s.ticker, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
WHERE statement = 'balance'
