-- uses: conform_statements, pending_tickers
PIVOT (
    FROM conform_statements
    WHERE statement = 'cash_direct' AND ticker IN (SELECT ticker FROM pending_tickers WHERE loader = 'cash_flow')
)
ON item IN (SELECT item FROM line_templates WHERE statement = 'cash_direct' ORDER BY ordinal)
USING max(value) GROUP BY ticker, year
