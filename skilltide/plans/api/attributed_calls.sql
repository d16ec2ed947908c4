SELECT *, epoch_us(timestamp) AS micros, timezone('UTC', timestamp)::DATE AS day
FROM api_usage_logs
WHERE key_id IS NOT NULL AND timestamp IS NOT NULL
