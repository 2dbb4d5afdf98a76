-- uses: json_kinds
WITH RECURSIVE walked AS (
    SELECT feed, request, ingest_seq, fetched_at, '$' AS path, try_cast(data AS JSON) AS value
    FROM (
        SELECT 'statements' AS feed, report_type::VARCHAR AS request, ingest_seq, fetched_at, status, data
        FROM statement_payloads
        UNION SELECT 'quotes', request, ingest_seq, fetched_at, status, data FROM quote_payloads
    )
    WHERE status = 200 AND json_valid(data)
    UNION ALL
    SELECT feed, request, ingest_seq, fetched_at, path || coalesce('.' || unnest(json_keys(value)), '[]'),
        unnest(json_extract(value, '$[*]') || json_extract(value, '$.*'))
    FROM walked
    WHERE json_type(value) IN ('ARRAY', 'OBJECT')
)
SELECT feed, request, path, kind, count(*) AS occurrences, count(DISTINCT ingest_seq) AS responses,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM walked JOIN json_kinds ON json_type = coalesce(json_type(value), 'NULL')
GROUP BY ALL
