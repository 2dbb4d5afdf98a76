-- uses: quote_responses
SELECT date_trunc('hour', fetched_at) AS hour_start, request, count(*) AS responses,
    count(*) FILTER (r.usable) AS usable, count(*) FILTER (status = 200 AND len(elements) = 0) AS no_quotes,
    count(*) FILTER (status IS DISTINCT FROM 200 OR elements IS NULL) AS failed,
    coalesce(sum(len(elements)) FILTER (r.usable), 0)::BIGINT AS quotes
FROM quote_responses r
GROUP BY hour_start, request
