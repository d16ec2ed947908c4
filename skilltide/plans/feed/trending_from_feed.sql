SELECT *, row_number() OVER (ORDER BY count DESC, skill)::INT AS rank
FROM (
    SELECT skill, sum(count)::BIGINT AS count
    FROM (${latest_daily_counts})
    WHERE day >= DATE '2024-02-19' - 4
    GROUP BY skill
)
QUALIFY rank <= 15
