-- uses: backfill_bars, pending_tickers
SELECT *, true AS added FROM backfill_bars WHERE ticker IN (SELECT ticker FROM pending_tickers WHERE loader = 'price')
UNION ALL BY NAME SELECT *, false AS added FROM daily_prices
