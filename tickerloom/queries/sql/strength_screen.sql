-- uses: ratio_inputs
WITH measures AS (
    SELECT *, if(total_assets > 0, net_profit / total_assets, NULL) AS asset_return,
        if(net_revenue > 0, (net_revenue + cogs) / net_revenue, NULL) AS margin,
        if(total_assets > 0, net_revenue / total_assets, NULL) AS turnover,
        if(current_liabilities > 0, current_assets / current_liabilities, NULL) AS liquidity,
        if(total_assets > 0, debt / total_assets, NULL) AS gearing
    FROM ratio_inputs
), tests AS (
    SELECT now.ticker, now.year, now.net_profit > 0 AS profitable, now.cfo > 0 AS cash_positive,
        now.cfo > now.net_profit AS cash_backed, now.asset_return > was.asset_return AS return_up,
        now.margin > was.margin AS margin_up, now.turnover > was.turnover AS turnover_up,
        now.liquidity > was.liquidity AS liquidity_up, NOT now.gearing > was.gearing AS debt_held,
        NOT now.shares > was.shares AS shares_held,
        [profitable, cash_positive, cash_backed, return_up, margin_up, turnover_up, liquidity_up, debt_held, shares_held]
            AS outcomes
    FROM measures AS now LEFT JOIN measures AS was ON was.ticker = now.ticker AND was.year = now.year::BIGINT - 1
)
SELECT * EXCLUDE (outcomes), list_count(outcomes)::INT AS tested, len([x FOR x IN outcomes IF x])::INT AS score
FROM tests
