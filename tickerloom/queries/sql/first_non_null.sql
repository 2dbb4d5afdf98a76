-- uses: flatten_statements
SELECT ticker, report_type, label, year,
    arg_min(f.value, f.position) FILTER (f.value IS NOT NULL) AS value,
    min(f.position) FILTER (f.value IS NOT NULL) AS position, count(*)::INT AS lines
FROM flatten_statements f
GROUP BY ticker, report_type, label, year
