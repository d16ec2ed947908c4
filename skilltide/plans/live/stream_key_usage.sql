SELECT key_id, count(*) AS request_count, max(ts) AS last_used
FROM (${resolved_requests})
WHERE key_id IS NOT NULL
GROUP BY key_id
