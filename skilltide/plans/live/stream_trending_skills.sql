SELECT
    fetched_at,
    skill,
    sum(count)::BIGINT AS count,
    row_number() OVER (PARTITION BY fetched_at ORDER BY sum(count) DESC, skill)::INT AS rank
FROM (${daily_skill_counts})
GROUP BY fetched_at, skill
QUALIFY rank <= 15
