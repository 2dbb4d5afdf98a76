-- uses: balance_figures, income_figures
SELECT p.ticker, date, f.year AS fiscal_year, nullif((close * 1000) * (charter_capital / 10000), 'nan') AS market_cap,
    market_cap / nullif(parent_profit, 0) AS pe, market_cap / nullif(owners_equity, 0) AS pb,
    market_cap / nullif(net_revenue, 0) AS ps
FROM daily_prices p
ASOF LEFT JOIN (FROM balance_figures JOIN income_figures USING (ticker, year)) f
    ON f.ticker = p.ticker AND year(p.date) > f.year
