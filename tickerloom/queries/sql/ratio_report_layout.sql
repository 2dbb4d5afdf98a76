-- uses: clean_ratio_cells
SELECT ticker, ordinal, item, label, is_heading, heading,
    max(value) FILTER (year = 2019) AS y2019,
    max(value) FILTER (year = 2020) AS y2020,
    max(value) FILTER (year = 2021) AS y2021,
    max(value) FILTER (year = 2022) AS y2022,
    max(value) FILTER (year = 2023) AS y2023,
    max(value) FILTER (year = 2024) AS y2024,
    max(value) FILTER (year = 2025) AS y2025
FROM (SELECT DISTINCT ticker, 'ratio' AS statement FROM clean_ratio_cells WHERE ticker IS NOT NULL)
JOIN (
    SELECT *, last_value(if(is_heading, item, NULL) IGNORE NULLS) OVER (PARTITION BY statement ORDER BY ordinal)
        AS heading
    FROM line_templates
) USING (statement)
LEFT JOIN (SELECT ticker, year, ratio AS item, value FROM clean_ratio_cells) USING (ticker, item)
GROUP BY ALL
