-- uses: income_lines, pending_tickers
PIVOT (FROM income_lines WHERE ticker IN (SELECT ticker FROM pending_tickers WHERE loader = 'income'))
ON item IN (SELECT item FROM line_templates WHERE statement = 'income' ORDER BY ordinal)
USING max(value) GROUP BY ticker, year
