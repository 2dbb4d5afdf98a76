-- uses: quarterly_income_lines
WITH panel AS (
    SELECT *, year * 4 + quarter AS number
    FROM (
        PIVOT quarterly_income_lines ON item IN ('net_revenue', 'parent_profit')
        USING max(value) GROUP BY ticker, year, quarter
    )
)
SELECT p.ticker, p.year, p.quarter,
    CASE WHEN count(w.net_revenue) = 4 THEN sum(w.net_revenue) END AS trailing_revenue,
    CASE WHEN count(w.parent_profit) = 4 THEN sum(w.parent_profit) END AS trailing_profit,
    max(p.net_revenue / b.net_revenue) FILTER (b.net_revenue > 0) AS revenue_factor
FROM panel p
JOIN panel w ON w.ticker = p.ticker AND w.number BETWEEN p.number - 3 AND p.number
LEFT JOIN panel b ON b.ticker = p.ticker AND b.number = p.number - 4
GROUP BY ALL
