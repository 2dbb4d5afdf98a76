-- uses: conform_statements, pending_tickers
PIVOT (
    FROM conform_statements
    WHERE statement = 'balance' AND ticker IN (SELECT ticker FROM pending_tickers WHERE loader = 'balance')
)
ON item IN (SELECT item FROM line_templates WHERE statement = 'balance' ORDER BY ordinal)
USING max(value) GROUP BY ticker, year
