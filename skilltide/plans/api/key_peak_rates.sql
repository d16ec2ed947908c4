SELECT
    key_id,
    count(*) AS calls,
    max(load) AS peak_calls,
    first(timestamp ORDER BY load DESC, timestamp) AS peak_at
FROM (
    SELECT *, count(*) OVER (PARTITION BY key_id ORDER BY micros RANGE 59999999 PRECEDING) AS load
    FROM (${attributed_calls})
)
GROUP BY key_id
