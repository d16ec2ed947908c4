SELECT
    timezone('UTC', timestamp)::DATE AS day,
    endpoint,
    count(*) AS calls,
    count(DISTINCT key_id) AS callers,
    count(*) FILTER (status_code >= 400) AS errors,
    avg(response_ms) AS mean_ms,
    list(response_ms ORDER BY response_ms NULLS LAST)[(95 * count(response_ms) + 99) // 100] AS p95_ms,
    max(response_ms) AS max_ms
FROM api_usage_logs
WHERE timestamp IS NOT NULL
GROUP BY day, endpoint
