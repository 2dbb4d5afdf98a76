-- uses: vendor_means
SELECT *, ticker IN (SELECT ticker FROM vendor_means WHERE metric = 'dio') AS has_inventory_days
FROM (
    PIVOT vendor_means
    ON metric IN ('ev_ebitda', 'gross_margin', 'net_margin', 'current_ratio', 'dso', 'dio', 'inventory_turnover',
        'asset_turnover', 'debt_to_equity')
    USING max(value) GROUP BY ticker, year
)
WHERE year NOT BETWEEN 2013 AND 2018
