-- uses: clean_statements, income_lines, company_tickers
WITH fresh AS (
    SELECT ticker, year, list(value ORDER BY ordinal) AS amounts
    FROM income_lines SEMI JOIN company_tickers USING (ticker)
    GROUP BY ALL
)
SELECT *, 'feed' AS origin FROM fresh
UNION ALL
SELECT ticker, year, amounts, 'stored'
FROM clean_statements ANTI JOIN fresh USING (ticker)
WHERE statement = 'income' AND ticker IS NOT NULL
