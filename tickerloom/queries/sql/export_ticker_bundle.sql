-- uses: all_statement_lines, price_history, company_tickers
SELECT *
FROM (
    SELECT ticker, if(statement LIKE 'cash%', 'cash_flow', statement) AS section, ordinal, year::VARCHAR AS period,
        label, value
    FROM all_statement_lines
    UNION ALL BY NAME
    SELECT ticker, 'prices' AS section, 0 AS ordinal, date_text AS period, open, high, low, close, volume
    FROM price_history
)
SEMI JOIN company_tickers USING (ticker)
