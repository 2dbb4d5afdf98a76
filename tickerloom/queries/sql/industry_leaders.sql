-- uses: ratio_inputs, clean_companies
SELECT industry_name, year, row_number() OVER (industry ORDER BY market_cap DESC, ticker)::INT AS position, ticker,
    market_cap, market_cap / sum(market_cap) OVER industry AS industry_share
FROM ratio_inputs JOIN clean_companies USING (ticker)
WHERE industry_name IS NOT NULL AND market_cap > 0
WINDOW industry AS (PARTITION BY industry_name, year)
QUALIFY position <= 5
