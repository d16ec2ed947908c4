WITH calls AS (${attributed_calls}),
starts AS (
    SELECT key_id, timestamp AS session_start
    FROM calls
    QUALIFY coalesce(micros - lag(micros) OVER (PARTITION BY key_id ORDER BY micros) > 1800e6, true)
)
SELECT
    calls.key_id,
    session_start,
    max(timestamp) AS session_end,
    count(*) AS calls,
    count(DISTINCT endpoint) AS endpoints
FROM calls
ASOF JOIN starts ON calls.key_id = starts.key_id AND timestamp >= session_start
GROUP BY ALL
