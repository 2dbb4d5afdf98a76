-- uses: income_figures
SELECT year, (3 - bit_count(grouping(icb_name2, icb_name3, icb_name4)))::INT AS depth, icb_name2, icb_name3, icb_name4,
    count(*) AS tickers, count(*) FILTER (i.parent_profit < 0) AS loss_makers,
    sum(i.net_revenue) AS net_revenue, sum(i.parent_profit) AS parent_profit
FROM income_figures i
LEFT JOIN (
    FROM (SELECT *, upper(regexp_replace(symbol, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS ticker FROM listing)
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ingest_seq DESC) = 1
) USING (ticker)
GROUP BY year, ROLLUP (icb_name2, icb_name3, icb_name4)
