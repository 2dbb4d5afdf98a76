-- uses: clean_ratio_cells, clean_companies
SELECT ticker, year, ratio, industry_name, value, count(*) OVER peer_group AS peers,
    median(value) OVER peer_group AS peer_median, rank() OVER (peer_group ORDER BY value DESC) AS peer_rank
FROM clean_ratio_cells JOIN clean_companies USING (ticker)
WHERE industry_name IS NOT NULL AND value IS NOT NULL
WINDOW peer_group AS (PARTITION BY industry_name, year, ratio)
