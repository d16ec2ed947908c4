WITH members AS (
    SELECT
        id,
        date_trunc('month', timezone('UTC', created_at))::DATE AS cohort,
        count(*) OVER (PARTITION BY cohort) AS cohort_keys
    FROM api_keys
)
SELECT
    cohort,
    date_diff('month', cohort, day)::INT AS month_no,
    cohort_keys,
    count(DISTINCT id) AS active_keys,
    count(DISTINCT id) / cohort_keys AS retention
FROM members
JOIN (${attributed_calls}) ON key_id = id AND day >= cohort
GROUP BY cohort, month_no, cohort_keys
