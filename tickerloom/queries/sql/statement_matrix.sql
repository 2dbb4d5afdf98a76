-- uses: all_statement_lines
SELECT ticker, statement, ordinal, item, label,
    max(value) FILTER (year = 2019) AS y2019,
    max(value) FILTER (year = 2020) AS y2020,
    max(value) FILTER (year = 2021) AS y2021,
    max(value) FILTER (year = 2022) AS y2022,
    max(value) FILTER (year = 2023) AS y2023,
    max(value) FILTER (year = 2024) AS y2024,
    max(value) FILTER (year = 2025) AS y2025
FROM all_statement_lines
GROUP BY ALL
