WITH paid AS (
    SELECT
        role,
        skills,
        (salary_min::BIGINT + salary_max) / 2 AS pay,
        median(pay) OVER (PARTITION BY role) AS role_median
    FROM (${tagged_jobs})
    WHERE currency = 'USD' AND salary_min > 0 AND salary_min <= salary_max
)
SELECT
    role,
    skill,
    count(*) AS postings,
    quantile_cont(pay, 0.25) AS p25,
    median(pay) AS median,
    quantile_cont(pay, 0.75) AS p75,
    median(pay) / any_value(role_median) AS premium
FROM (SELECT *, unnest(skills) AS skill FROM paid)
GROUP BY role, skill
