-- uses: flatten_statements
WITH numbered AS (
    SELECT DISTINCT ticker, position,
        CASE WHEN label IN (SELECT label FROM line_templates WHERE statement = 'balance' AND occurrence > 0)
            THEN label || '_' || occurrence ELSE label END AS numbered_label
    FROM flatten_statements
    WHERE report_type = 1
), parts AS (
    SELECT *, split_part(numbered_label, '_', 1) AS stem, substr(numbered_label, length(stem) + 2) AS rest,
        CASE WHEN regexp_full_match(rest, '[0-9]{1,9}') THEN rest::INT ELSE -1 END AS suffix
    FROM numbered
)
SELECT * EXCLUDE (rest), row_number() OVER (PARTITION BY ticker ORDER BY stem, suffix, position)::INT AS sort_rank
FROM parts
