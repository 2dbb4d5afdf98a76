WITH responses AS (FROM statement_payloads), bars AS (FROM price_feed), earlier AS (
    WITH statement_payloads AS (FROM responses WHERE fetched_at::DATE <= DATE '2025-10-24'),
        price_feed AS (FROM bars WHERE time::DATE <= DATE '2025-10-24')
    FROM (<export_ticker_bundle>)
), later AS (
    WITH statement_payloads AS (FROM responses WHERE fetched_at::DATE <= DATE '2025-11-04')
    FROM (<export_ticker_bundle>)
)
SELECT ticker, section, ordinal, period,
    CASE WHEN e.ticker IS NULL THEN 'added' WHEN l.ticker IS NULL THEN 'removed' ELSE 'changed' END AS change,
    e.label AS old_label, l.label AS new_label,
    if(section = 'prices', e.close, e.value) AS old_value, if(section = 'prices', l.close, l.value) AS new_value
FROM earlier AS e FULL JOIN later AS l USING (ticker, section, ordinal, period)
WHERE e.ticker IS NULL OR l.ticker IS NULL
    OR (e.label, e.value, e.open, e.high, e.low, e.close, e.volume)
        IS DISTINCT FROM (l.label, l.value, l.open, l.high, l.low, l.close, l.volume)
