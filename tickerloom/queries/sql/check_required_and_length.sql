WITH cells(table_name, ingest_seq, column_name, content, required, longest) AS (
    SELECT 'listing', ingest_seq, 'symbol', symbol, true, 10 FROM listing
    UNION ALL SELECT 'listing', ingest_seq, 'organ_name', organ_name, false, 300 FROM listing
    UNION ALL SELECT 'listing', ingest_seq, 'icb_name3', icb_name3, false, 200 FROM listing
    UNION ALL SELECT 'price_feed', ingest_seq, 'ticker', ticker, true, 10 FROM price_feed
    UNION ALL SELECT 'price_feed', ingest_seq, 'time', time::VARCHAR, true, NULL FROM price_feed
    UNION ALL SELECT 'statement_payloads', ingest_seq, unnest(['ticker', 'year', 'quarter']),
        unnest([ticker, year::VARCHAR, quarter::VARCHAR]), true, unnest([10, NULL, NULL])
    FROM statement_payloads WHERE report_type = 2
)
SELECT DISTINCT table_name, ingest_seq, column_name,
    CASE WHEN content IS NULL THEN 'required' ELSE 'too_long' END AS rule, length(content)::INT AS chars
FROM cells
WHERE required AND content IS NULL OR length(content) > longest
