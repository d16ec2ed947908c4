WITH tagged AS MATERIALIZED (SELECT * FROM (${tagged_jobs}) WHERE employer IS NOT NULL),
main_roles AS (
    SELECT employer, first(role ORDER BY n DESC, role) AS main_role
    FROM (SELECT employer, role, count(*) AS n FROM tagged GROUP BY ALL)
    GROUP BY employer
),
skill_lists AS (
    SELECT employer, list(skill ORDER BY n DESC, skill)[:5] AS top_skills
    FROM (
        SELECT employer, skill, count(*) AS n
        FROM (SELECT employer, unnest(skills) AS skill FROM tagged)
        GROUP BY ALL
    )
    GROUP BY employer
)
SELECT
    employer AS company,
    count(*) AS postings,
    min(scraped_at) AS first_seen,
    max(scraped_at) AS last_seen,
    main_role,
    coalesce(top_skills, []) AS top_skills
FROM tagged
JOIN main_roles USING (employer)
LEFT JOIN skill_lists USING (employer)
GROUP BY ALL
