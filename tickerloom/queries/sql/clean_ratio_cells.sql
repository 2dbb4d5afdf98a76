-- Every ratio of every surviving row, as stored and as cleaned.
-- uses: surviving_ratios, zero_rules
SELECT c.*,
    CASE WHEN isfinite(raw) AND (raw <> 0 OR z.ratio IS NOT NULL AND year IS DISTINCT FROM unknown_in) THEN raw END
        AS value
FROM (FROM surviving_ratios UNPIVOT INCLUDE NULLS (raw FOR ratio IN (COLUMNS(* EXCLUDE (row_seq, ticker, year))))) c
LEFT JOIN zero_rules z ON z.ratio = c.ratio
