-- uses: financial_ratios, pending_tickers
SELECT * FROM financial_ratios WHERE ticker IN (SELECT ticker FROM pending_tickers WHERE loader = 'ratio')
