SELECT
    id,
    created_at,
    count(r.request_id) AS calls,
    min(r.ts) AS first_call,
    min(r.ts) FILTER (r.status_code = 200) AS first_success,
    (epoch_us(first_success) - epoch_us(created_at)) // 1000000 AS seconds_to_success
FROM (${keys_register}) AS k
LEFT JOIN (${resolved_requests}) AS r
    ON r.key_hash = k.key_hash AND coalesce(r.ts >= k.created_at, true)
WHERE id NOT IN (SELECT id FROM api_keys)
GROUP BY id, created_at
