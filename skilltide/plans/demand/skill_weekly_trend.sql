SELECT date_trunc('week', day)::DATE AS week_start, coalesce(sum(count), 0)::BIGINT AS total
FROM skills
WHERE day >= DATE '2024-01-30' - 84 AND skill ILIKE '%python%'
GROUP BY week_start
