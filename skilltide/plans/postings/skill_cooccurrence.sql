WITH mentions AS MATERIALIZED (
    SELECT external_id, skill, count(*) OVER (PARTITION BY skill) AS n FROM (${job_mentions})
)
SELECT
    a.skill AS skill_a,
    b.skill AS skill_b,
    count(*) AS postings,
    count(*) / (a.n + b.n - count(*)) AS jaccard,
    count(*) * (SELECT count(*) FROM jobs) / (a.n * b.n) AS lift
FROM mentions AS a
JOIN mentions AS b ON a.external_id = b.external_id AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.n, b.n
