-- uses: conform_statements
WITH figures AS (
    PIVOT conform_statements
    ON item IN ('total_assets', 'total_funding', 'current_assets', 'long_term_assets', 'liabilities', 'total_equity',
        'net_cash_flow', 'cfo', 'cfi', 'cff', 'closing_cash', 'cash_and_equivalents')
    USING max(value) GROUP BY ticker, year
), sides AS (
    SELECT ticker, year, 'balanced' AS rule, total_assets AS stated, total_funding AS expected FROM figures
    UNION ALL SELECT ticker, year, 'asset_parts', total_assets, current_assets + long_term_assets FROM figures
    UNION ALL SELECT ticker, year, 'funding_parts', total_funding, liabilities + total_equity FROM figures
    UNION ALL SELECT ticker, year, 'cash_parts', net_cash_flow, cfo + cfi + cff FROM figures
    UNION ALL SELECT ticker, year, 'cash_agrees', closing_cash, cash_and_equivalents FROM figures
)
SELECT *, abs(stated - expected) <= 1 AS holds FROM sides WHERE stated IS NOT NULL AND expected IS NOT NULL
