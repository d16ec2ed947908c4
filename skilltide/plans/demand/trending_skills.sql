SELECT *, row_number() OVER (ORDER BY count DESC, skill)::INT AS rank
FROM (
    SELECT skill, coalesce(sum(count), 0)::BIGINT AS count
    FROM skills
    WHERE day >= DATE '2024-01-30' - 4
    GROUP BY skill
)
QUALIFY rank <= 15
