-- uses: quarterly_income_lines
PIVOT quarterly_income_lines
ON item IN (SELECT item FROM line_templates WHERE statement = 'income' ORDER BY ordinal)
USING max(value) GROUP BY ticker, year, quarter
