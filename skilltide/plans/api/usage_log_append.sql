SELECT * FROM api_usage_logs
UNION ALL BY NAME
SELECT * EXCLUDE (request_id) FROM (${stream_usage_log})
