-- uses: sound_bars, conform_statements, clean_companies
WITH capital AS (
    SELECT ticker, year, value / 10000 AS shares FROM conform_statements WHERE item = 'charter_capital' AND value > 0
), listed AS (
    SELECT ticker, industry_name, date
    FROM (SELECT ticker, min(date) AS first_day, max(date) AS last_day FROM sound_bars GROUP BY ticker)
    JOIN clean_companies USING (ticker)
    JOIN (SELECT DISTINCT date FROM sound_bars) ON date > first_day AND date <= last_day
    WHERE industry_name IS NOT NULL
), days AS (
    SELECT industry_name, l.date, count(*) AS members, sum(latest.close * 1000 * shares) AS market_cap,
        market_cap / sum(before.close * 1000 * shares) AS factor
    FROM listed l
    ASOF JOIN capital c ON c.ticker = l.ticker AND c.year < year(l.date)
    ASOF JOIN sound_bars latest ON latest.ticker = l.ticker AND latest.date <= l.date
    ASOF JOIN sound_bars before ON before.ticker = l.ticker AND before.date < l.date
    GROUP BY industry_name, l.date
)
SELECT *, 100 * product(factor) OVER (PARTITION BY industry_name ORDER BY date) AS level FROM days
