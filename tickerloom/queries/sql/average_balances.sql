-- uses: balance_figures
SELECT b.ticker, b.year, p.year AS previous_year,
    (p.total_assets + b.total_assets) / 2 AS avg_total_assets,
    (p.total_equity + b.total_equity) / 2 AS avg_total_equity,
    (p.current_liabilities + b.current_liabilities) / 2 AS avg_current_liabilities,
    (p.payables + b.payables) / 2 AS avg_payables
FROM balance_figures b ASOF LEFT JOIN balance_figures p ON p.ticker = b.ticker AND b.year > p.year
