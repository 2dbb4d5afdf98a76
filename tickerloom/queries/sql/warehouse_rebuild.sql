-- The keys that the jobs leave in a warehouse that started empty, counted per table.
-- uses: company_universe, all_statement_lines, supplied_ratios, archivable_quarters
-- uses: backfill_bars, flatten_quotes, complete_polls
WITH universe AS (
    SELECT ticker FROM company_universe WHERE action <> 'kept'
), mark AS (
    SELECT max(date) FROM backfill_bars SEMI JOIN universe USING (ticker) HAVING max(date) < DATE '2025-11-04'
), bars AS (
    SELECT ticker, date FROM backfill_bars
    UNION SELECT ticker, date FROM flatten_quotes
    WHERE request = 'catch_up' AND date BETWEEN (FROM mark) AND DATE '2025-11-04'
    UNION SELECT ticker, date FROM complete_polls
), loaded AS (
    SELECT 'companies' AS table_name, ticker, NULL AS year FROM universe
    UNION ALL SELECT DISTINCT statement, ticker, year FROM all_statement_lines WHERE year BETWEEN 2019 AND 2025
    UNION ALL SELECT 'ratio', ticker, year FROM supplied_ratios WHERE year BETWEEN 2019 AND 2025
    UNION ALL SELECT 'quarterly', ticker, year FROM archivable_quarters
    UNION ALL SELECT 'daily_prices', ticker, year(date) FROM bars
)
SELECT table_name, count(ticker) AS row_count, count(DISTINCT ticker) AS tickers,
    min(year)::INT AS first_year, max(year)::INT AS last_year
FROM (
    SELECT unnest(['companies', 'balance', 'income', 'cash_indirect', 'cash_direct', 'ratio', 'quarterly',
        'daily_prices']) AS table_name
)
LEFT JOIN (FROM loaded SEMI JOIN universe USING (ticker)) USING (table_name)
GROUP BY table_name
