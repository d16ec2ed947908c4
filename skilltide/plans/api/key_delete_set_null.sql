SELECT * REPLACE (
    if(key_id IN (SELECT id FROM api_keys WHERE NOT is_active), NULL, key_id) AS key_id
)
FROM api_usage_logs
