WITH days AS (
    SELECT day AS as_of, lag(day) OVER (ORDER BY day) AS day_before
    FROM (SELECT DISTINCT day FROM skills)
),
leaders AS MATERIALIZED (
    SELECT
        as_of,
        day_before,
        skill,
        coalesce(sum(count), 0)::BIGINT AS total,
        row_number() OVER (PARTITION BY as_of ORDER BY total DESC, skill)::INT AS rank
    FROM days
    JOIN skills ON day BETWEEN as_of - 4 AND as_of
    GROUP BY as_of, day_before, skill
    QUALIFY rank <= 15
)
SELECT now.as_of, now.skill, now.total AS count, now.rank, before.rank AS previous_rank
FROM leaders AS now
LEFT JOIN leaders AS before ON before.as_of = now.day_before AND before.skill = now.skill
