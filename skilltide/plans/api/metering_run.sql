SELECT id, request_count, last_used, count(key_id) AS log_rows
FROM (${key_usage_update})
LEFT JOIN (${usage_log_append}) ON key_id = id
GROUP BY ALL
