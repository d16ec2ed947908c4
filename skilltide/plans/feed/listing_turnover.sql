WITH days AS MATERIALIZED (${listed_days}),
sightings AS (
    SELECT
        day,
        day_no,
        (external_id, day_no - 1) IN (SELECT (external_id, day_no) FROM days) AS continues,
        (external_id, day_no + 1) NOT IN (SELECT (external_id, day_no) FROM days) AS leaves,
        day = min(day) OVER (PARTITION BY external_id)
            AND external_id NOT IN (SELECT external_id FROM jobs) AS is_fresh
    FROM days
)
SELECT
    day,
    count(*) AS listed,
    count(*) FILTER (is_fresh) AS fresh,
    count(*) FILTER (continues) AS continuing,
    count(*) FILTER (NOT is_fresh AND NOT continues) AS returned,
    lag(count(*) FILTER (leaves), 1, 0) OVER (ORDER BY day) AS gone
FROM sightings
GROUP BY day
