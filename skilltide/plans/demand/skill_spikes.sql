WITH series AS (
    SELECT skill, day, coalesce(sum(count), 0)::BIGINT AS total
    FROM (
        SELECT skill, unnest((SELECT list(DISTINCT day) FROM skills)) AS day
        FROM (SELECT DISTINCT skill FROM skills)
    )
    LEFT JOIN skills USING (skill, day)
    GROUP BY skill, day
)
SELECT
    skill,
    day,
    total,
    avg(total) OVER earlier AS baseline,
    (total - baseline) / nullif(stddev_samp(total) OVER earlier, 0) AS z_score
FROM series
WINDOW earlier AS (PARTITION BY skill ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 28 AND abs(z_score) > 3
