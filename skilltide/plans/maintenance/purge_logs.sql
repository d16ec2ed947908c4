SELECT * FROM api_usage_logs
WHERE timestamp IS NULL OR timestamp >= TIMESTAMPTZ '2023-01-30 12:00:00+00'
