SELECT
    id,
    request_count,
    count(key_id) AS log_rows,
    max(timestamp) AS last_logged,
    request_count - log_rows AS unlogged,
    CASE sign(unlogged)
        WHEN 0 THEN 'equal' WHEN 1 THEN 'counter_ahead' WHEN -1 THEN 'log_ahead' ELSE 'unknown'
    END AS verdict
FROM api_keys
LEFT JOIN api_usage_logs ON key_id = id
GROUP BY id, request_count
