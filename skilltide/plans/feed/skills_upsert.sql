SELECT skill, role, day, coalesce(fresh.count, skills.count) AS count
FROM skills
FULL JOIN (${latest_daily_counts}) AS fresh USING (skill, role, day)
