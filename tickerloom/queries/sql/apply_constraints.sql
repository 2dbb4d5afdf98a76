-- uses: clean_companies, clean_keys
WITH verdicts AS (
    SELECT table_name,
        ticker IS NULL OR year IS NULL OR count(*) OVER (PARTITION BY table_name, ticker, year) > 1 AS bad_key,
        ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM clean_companies) AS orphan,
        year NOT BETWEEN 2019 AND 2025 AS bad_year
    FROM clean_keys
), counted AS (
    SELECT table_name, unnest(['primary_key', 'foreign_key', 'year_range']) AS rule, count(bad_key) AS rows_checked,
        unnest([count(*) FILTER (bad_key), count(*) FILTER (orphan), count(*) FILTER (bad_year)]) AS violations
    FROM (SELECT unnest(['balance', 'income', 'cash_indirect', 'cash_direct', 'ratio']) AS table_name)
    LEFT JOIN verdicts USING (table_name)
    GROUP BY table_name
)
SELECT *, sum(violations) OVER () = 0 AS enforced FROM counted
