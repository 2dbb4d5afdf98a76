-- For the ratios whose zeros are not always unknown: the only year in which they are, if any.
SELECT unnest(['roaa', 'roea', 'roce', 'revenue_growth', 'net_income_growth', 'days_payable_outstanding',
    'payable_turnover', 'cash_conversion_cycle']) AS ratio, 2019 AS unknown_in
UNION ALL
SELECT unnest(['days_sales_outstanding', 'days_inventory_outstanding', 'inventory_turnover', 'total_asset_turnover',
    'debt_to_equity_ratio', 'debt_to_assets_ratio']), NULL
