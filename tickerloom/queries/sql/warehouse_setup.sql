SELECT 'analysis_data' AS namespace, 'companies_list' AS table_name,
    'ticker,company_name,industry_name' AS column_names, 'ticker' AS key_columns, count(*) AS row_count
FROM companies
UNION ALL SELECT 'raw', 'ic_quarter', 'ticker,year,quarter,data,inserted_at', 'ticker,year,quarter', 0
UNION ALL SELECT 'raw', 'daily_price_history', 'ticker,open,high,low,close,volume,date', 'ticker,date', count(*)
FROM daily_prices
