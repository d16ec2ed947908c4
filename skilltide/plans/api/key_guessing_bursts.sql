WITH tries AS (
    SELECT ts, if(key_hash NOT IN (SELECT key_hash FROM api_keys), key_hash, NULL) AS unknown_key
    FROM (${resolved_requests})
),
minutes AS (
    SELECT
        date_trunc('minute', ts) AS start,
        count(unknown_key) AS requests,
        count(DISTINCT unknown_key) AS keys
    FROM tries
    GROUP BY start
),
guessed AS (
    SELECT *, greatest(median(keys) OVER () + 2 * mad(keys::DOUBLE) OVER (), 1) AS guess
    FROM minutes
),
raised AS (
    SELECT
        *,
        greatest(
            quantile_cont(keys, 0.9) FILTER (keys <= 2 * guess + 5 * sqrt(guess)) OVER (), 1
        ) AS usual
    FROM guessed
    QUALIFY keys > 2 * usual
),
gaps AS (
    SELECT *, start - lag(start) OVER (ORDER BY start) > INTERVAL 5 MINUTE AS follows_pause
    FROM raised
)
SELECT
    min(start) AS first_minute,
    max(start) AS last_minute,
    sum(requests)::BIGINT AS requests,
    max(keys) AS peak_keys_per_minute
FROM (SELECT *, count(*) FILTER (follows_pause) OVER (ORDER BY start) AS burst FROM gaps)
GROUP BY burst, usual
HAVING max(keys) >= 5 AND max(keys) > 2 * usual + 5 * sqrt(usual)
