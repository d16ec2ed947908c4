WITH summary AS (${summary_stats}),
leaders AS (SELECT * FROM (${top_skills}) WHERE role_option = 'All roles'),
cells AS (${top_skills_per_role})
SELECT
    'summary' AS panel,
    unnest(['jobs', 'active_keys', 'requests', 'skills']) AS label,
    '' AS series,
    unnest([postings, active_keys, logged_requests, skills_tracked]) AS value
FROM summary
UNION ALL
SELECT 'top', skill, '', total FROM leaders
UNION ALL
SELECT 'trend', leaders.skill, day::VARCHAR, coalesce(sum(count), 0)::BIGINT
FROM (${lookback_filter}) AS recent
JOIN leaders ON rank = 1 AND contains(lower(recent.skill), lower(leaders.skill))
GROUP BY leaders.skill, day
UNION ALL
SELECT 'matrix', skill, role, coalesce(total, 0)
FROM (
    SELECT skill, unnest((SELECT list(DISTINCT role) FROM cells)) AS role
    FROM (SELECT DISTINCT skill FROM cells)
)
LEFT JOIN cells USING (skill, role)
