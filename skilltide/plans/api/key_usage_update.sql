SELECT api_keys.* REPLACE (
    greatest(api_keys.last_used, fresh.last_used) AS last_used,
    api_keys.request_count + coalesce(fresh.request_count, 0) AS request_count
)
FROM api_keys
LEFT JOIN (${stream_key_usage}) AS fresh ON key_id = id
