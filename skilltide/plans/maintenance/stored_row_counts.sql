SELECT 'jobs' AS table_name, count(*) AS rows_before FROM jobs
UNION ALL SELECT 'skills', count(*) FROM skills
UNION ALL SELECT 'api_keys', count(*) FROM api_keys
UNION ALL SELECT 'api_usage_logs', count(*) FROM api_usage_logs
