-- uses: flatten_statements
WITH chosen AS (
    SELECT *, CASE report_type WHEN 1 THEN 'balance' WHEN 4 THEN 'cash_indirect' ELSE 'cash_direct' END AS statement
    FROM flatten_statements
    WHERE report_type <> 3 OR ticker NOT IN (SELECT ticker FROM flatten_statements WHERE report_type = 4)
), periods AS (
    SELECT ticker, statement, year FROM chosen GROUP BY ALL HAVING statement <> 'balance' OR count(value) > 0
), standard AS (
    SELECT *, count(*) OVER (PARTITION BY statement, label) > 1 AS repeated FROM line_templates
)
SELECT p.ticker, p.statement, p.year, t.ordinal, t.item,
    avg(c.value) FILTER (NOT t.repeated OR c.occurrence = t.occurrence) AS value
FROM periods p
JOIN standard t USING (statement)
LEFT JOIN chosen c ON c.ticker = p.ticker AND c.statement = p.statement AND c.year = p.year AND c.label = t.label
GROUP BY ALL
