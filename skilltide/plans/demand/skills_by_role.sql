SELECT
    role,
    skill,
    coalesce(sum(count), 0)::BIGINT AS total,
    row_number() OVER (PARTITION BY role ORDER BY total DESC, skill)::INT AS rank
FROM (${lookback_filter})
GROUP BY role, skill
