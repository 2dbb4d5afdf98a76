-- uses: statement_responses, flatten_statements
WITH chosen AS (
    SELECT * FROM flatten_statements WHERE report_type IN (3, 4)
    QUALIFY report_type = max(report_type) OVER (PARTITION BY ticker)
)
SELECT ticker, CASE max(report_type) WHEN 4 THEN 'indirect' WHEN 3 THEN 'direct' ELSE 'none' END AS method,
    CASE
        WHEN bool_or(label = (SELECT label FROM line_templates WHERE line_key = 'cash_direct.sales_receipts'))
            THEN 'direct'
        WHEN bool_or(label = (SELECT label FROM line_templates WHERE line_key = 'cash_indirect.adjustments'))
            THEN 'indirect'
        ELSE 'unknown'
    END AS method_by_labels,
    count(DISTINCT year)::INT AS years
FROM (SELECT DISTINCT ticker FROM statement_responses WHERE report_type IN (3, 4) AND ticker IS NOT NULL)
LEFT JOIN chosen USING (ticker)
GROUP BY ticker
