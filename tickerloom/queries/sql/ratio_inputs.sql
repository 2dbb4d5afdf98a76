-- uses: supplied_ratios, balance_figures, income_figures, conform_statements, year_end_close
SELECT ticker, year, charter_capital, owners_equity, total_assets, current_assets, inventory, current_liabilities,
    net_revenue, cogs, pretax_profit, net_profit, parent_profit, c.value AS cfo, close,
    charter_capital / 10000 AS shares, (close * 1000) * shares AS market_cap, 0 - interest_expense AS interest,
    pretax_profit + interest AS ebit, (st_debt + current_lt_debt) + (lt_debt + convertible_bonds) AS debt,
    b.ticker IS NOT NULL OR i.ticker IS NOT NULL AS reported
FROM supplied_ratios
LEFT JOIN balance_figures b USING (ticker, year)
LEFT JOIN income_figures i USING (ticker, year)
LEFT JOIN (FROM conform_statements WHERE item = 'cfo') c USING (ticker, year)
LEFT JOIN year_end_close USING (ticker, year)
