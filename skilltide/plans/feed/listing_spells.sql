WITH listed AS MATERIALIZED (${listed_days}),
starts AS (
    SELECT * FROM listed
    ANTI JOIN listed AS o ON o.external_id = listed.external_id AND o.day_no = listed.day_no - 1
)
SELECT
    listed.external_id,
    starts.day AS first_day,
    max(listed.day) AS last_day,
    count(*) AS days_listed,
    max(listed.day) = (SELECT max(day) FROM listed) AS is_open
FROM listed
ASOF JOIN starts ON listed.external_id = starts.external_id AND listed.day >= starts.day
GROUP BY listed.external_id, starts.day
