-- uses: clean_companies, stored_keys, clean_keys, clean_ratio_cells
WITH counted AS (
    SELECT 'companies' AS table_name, (SELECT count(*) FROM companies) AS rows_before, 0 AS bad_year_rows,
        (SELECT count(*) FROM clean_companies) AS rows_after
    UNION ALL
    SELECT name, (SELECT count(*) FROM stored_keys WHERE table_name = name),
        (SELECT count(*) FROM stored_keys WHERE table_name = name
            AND (regexp_full_match(year, ' *[0-9]+ *') AND try_cast(year AS INT) BETWEEN 2019 AND 2025) IS NOT TRUE),
        (SELECT count(*) FROM clean_keys WHERE table_name = name)
    FROM (SELECT unnest(['balance', 'income', 'cash_indirect', 'cash_direct', 'ratio']) AS name)
)
SELECT table_name, rows_before, bad_year_rows, rows_before - bad_year_rows - rows_after AS duplicate_rows, rows_after,
    CASE table_name WHEN 'ratio' THEN (SELECT count(raw) - count(value) FROM clean_ratio_cells) ELSE 0 END
        AS ratios_nulled
FROM counted
