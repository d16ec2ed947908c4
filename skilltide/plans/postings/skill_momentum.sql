WITH periods AS MATERIALIZED (
    SELECT role, skills, scraped_at >= DATE '2024-01-01' AS is_current
    FROM (${tagged_jobs})
    WHERE scraped_at BETWEEN DATE '2023-12-02' AND DATE '2024-01-30'
),
roles AS (
    SELECT role, count(*) FILTER (is_current) AS now, count(*) FILTER (NOT is_current) AS before
    FROM periods
    GROUP BY role
),
pairs AS (
    SELECT
        role,
        skill,
        count(*) FILTER (is_current) AS current_postings,
        count(*) FILTER (NOT is_current) AS previous_postings
    FROM (SELECT *, unnest(skills) AS skill FROM periods)
    GROUP BY ALL
)
SELECT
    pairs.*,
    current_postings / nullif(now, 0) AS current_share,
    previous_postings / nullif(before, 0) AS previous_share,
    current_share / nullif(previous_share, 0) AS growth
FROM pairs
JOIN roles USING (role)
