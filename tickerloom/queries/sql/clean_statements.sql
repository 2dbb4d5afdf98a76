SELECT row_seq, statement, ticker, year, [nullif(amount, 'nan') FOR amount IN amounts] AS amounts
FROM (
    SELECT * REPLACE (upper(trim(ticker, ' ')) AS ticker, try_cast(year AS INT) AS year)
    FROM stored_statements
    WHERE regexp_full_match(year, ' *[0-9]+ *')
)
WHERE year BETWEEN 2019 AND 2025
QUALIFY ticker IS NULL OR row_seq = max(row_seq) OVER (PARTITION BY statement, ticker, year)
