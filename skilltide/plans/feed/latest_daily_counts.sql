-- For each skill, role and day, the count of the last snapshot that has them.
SELECT skill, role, day, arg_max(count, fetched_at) AS count
FROM (${daily_skill_counts})
GROUP BY ALL
