-- uses: quarterly_income_lines, income_lines
SELECT ticker, year, item, a.value AS annual, count(q.value)::INT AS quarters, sum(q.value) AS quarter_sum,
    CASE WHEN quarters < 4 OR annual IS NULL THEN 'incomplete' WHEN abs(quarter_sum - annual) <= 1 THEN 'agrees'
        ELSE 'differs' END AS state
FROM income_lines a JOIN quarterly_income_lines q USING (ticker, year, item)
GROUP BY ticker, year, item, a.value
