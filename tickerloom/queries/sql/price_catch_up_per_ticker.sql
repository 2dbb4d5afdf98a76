-- uses: flatten_quotes
WITH bars AS (
    SELECT ticker, date, open, high, low, close, volume, if(date = mark, 'updated', 'inserted') AS action
    FROM flatten_quotes JOIN (SELECT ticker, max(date) AS mark FROM daily_prices GROUP BY ticker) USING (ticker)
    WHERE request = 'catch_up' AND mark < DATE '2025-11-04' AND date BETWEEN mark AND DATE '2025-11-04'
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY ingest_seq DESC, position DESC) = 1
)
SELECT * FROM bars UNION ALL BY NAME SELECT *, 'kept' AS action FROM daily_prices ANTI JOIN bars USING (ticker, date)
