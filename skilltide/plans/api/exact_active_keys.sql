WITH visits AS (SELECT day, key_id, count(*) AS calls FROM (${attributed_calls}) GROUP BY ALL)
SELECT
    days.day,
    sum(calls) FILTER (visits.day = days.day)::BIGINT AS calls,
    count(DISTINCT key_id) FILTER (visits.day = days.day) AS keys_1d,
    count(DISTINCT key_id) FILTER (visits.day > days.day - 7) AS keys_7d,
    count(DISTINCT key_id) AS keys_30d
FROM (SELECT DISTINCT day FROM visits) AS days
JOIN visits ON visits.day BETWEEN days.day - 29 AND days.day
GROUP BY days.day
