SELECT upper(trim(c.ticker, ' ')) AS ticker, lower(trim(company_name, ' ')) AS company_name,
    lower(trim(industry_name, ' ')) AS industry_name
FROM companies c
QUALIFY row_number() OVER (
    PARTITION BY upper(trim(c.ticker, ' ')) ORDER BY c.ticker <> upper(trim(c.ticker, ' ')), c.ticker
) = 1
