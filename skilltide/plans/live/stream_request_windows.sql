SELECT
    timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour_start,
    endpoint,
    count(*) AS requests,
    count(*) FILTER (key_id IS NULL) AS refused,
    count(key_id) FILTER (status_code = 200) AS succeeded,
    count(key_id) FILTER (status_code IS DISTINCT FROM 200) AS failed
FROM (${resolved_requests})
GROUP BY ALL
