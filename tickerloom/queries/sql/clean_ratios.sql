-- uses: clean_ratio_cells
PIVOT clean_ratio_cells
ON ratio IN (SELECT item FROM line_templates WHERE statement = 'ratio' AND NOT is_heading ORDER BY ordinal)
USING max(value) GROUP BY row_seq, ticker, year
