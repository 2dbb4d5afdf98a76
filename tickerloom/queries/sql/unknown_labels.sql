-- DuckDB measures edit distance in bytes, so each pair of labels is first rewritten in one-byte letters.
-- uses: flatten_statements
WITH strays AS (
    SELECT report_type, statement, label, count(DISTINCT ticker) AS tickers, count(value) AS values_lost
    FROM (
        SELECT *, CASE report_type WHEN 1 THEN 'balance' WHEN 4 THEN 'cash_indirect' ELSE 'cash_direct' END AS statement
        FROM flatten_statements
    )
    ANTI JOIN line_templates USING (statement, label)
    GROUP BY ALL
), compared AS (
    SELECT s.*, t.ordinal, t.item,
        array_to_string(list_sort(list_distinct(string_split(s.label || t.label, ''))), '') AS letters,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes,
        levenshtein(translate(s.label, letters, bytes), translate(t.label, letters, bytes))::INT AS distance
    FROM strays s JOIN line_templates t USING (statement)
)
SELECT report_type, label, tickers, values_lost, item AS nearest_item, distance
FROM compared
QUALIFY row_number() OVER (PARTITION BY report_type, label ORDER BY distance, ordinal) = 1
