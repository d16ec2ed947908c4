SELECT
    (SELECT count(*) FROM jobs) AS postings,
    (SELECT count(*) FROM api_keys WHERE is_active) AS active_keys,
    (SELECT count(*) FROM api_usage_logs) AS logged_requests,
    (SELECT count(DISTINCT skill) FROM skills) AS skills_tracked
