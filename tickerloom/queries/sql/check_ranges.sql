-- uses: stored_keys
SELECT table_name, row_seq AS row_id, 'year_unreadable' AS rule, ticker, year AS found
FROM stored_keys WHERE NOT regexp_full_match(year, ' *[0-9]+ *')
UNION SELECT table_name, row_seq, 'year_range', ticker, year
FROM stored_keys WHERE regexp_full_match(year, ' *[0-9]+ *') AND try_cast(year AS DOUBLE) NOT BETWEEN 2019 AND 2025
UNION SELECT 'quarterly', ingest_seq, 'year_range', ticker, year::VARCHAR
FROM statement_payloads WHERE report_type = 2 AND year NOT BETWEEN 2019 AND 2025
UNION SELECT 'quarterly', ingest_seq, 'quarter_range', ticker, quarter::VARCHAR
FROM statement_payloads WHERE report_type = 2 AND quarter NOT BETWEEN 1 AND 4
