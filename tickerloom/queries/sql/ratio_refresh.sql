-- uses: financial_ratios, company_tickers, zero_rules
PIVOT (
    SELECT c.*,
        CASE WHEN isfinite(raw) AND (raw <> 0 OR z.ratio IS NOT NULL AND year IS DISTINCT FROM unknown_in) THEN raw END
            AS value
    FROM (FROM financial_ratios UNPIVOT INCLUDE NULLS (raw FOR ratio IN (COLUMNS(* EXCLUDE (ticker, year))))) c
    LEFT JOIN zero_rules z ON z.ratio = c.ratio
    WHERE year BETWEEN 2019 AND 2025 AND ticker IN (FROM company_tickers)
)
ON ratio IN (SELECT item FROM line_templates WHERE statement = 'ratio' AND NOT is_heading ORDER BY ordinal)
USING max(value) GROUP BY ticker, year
