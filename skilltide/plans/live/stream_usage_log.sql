SELECT
    request_id,
    key_id,
    endpoint,
    method,
    status_code,
    try_cast(trunc(elapsed_ms) AS INT) AS response_ms,
    ts AS timestamp
FROM (${resolved_requests})
WHERE key_id IS NOT NULL AND status_code = 200
