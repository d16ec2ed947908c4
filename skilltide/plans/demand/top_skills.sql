WITH options AS (
    SELECT unnest([
        'All roles', 'Data Engineer', 'ML Engineer', 'Data Scientist', 'Data Analyst',
        'Backend Engineer', 'Frontend Engineer', 'DevOps'
    ]) AS role_option
),
leaders AS (
    SELECT
        role_option,
        skill,
        coalesce(sum(count), 0)::BIGINT AS total,
        row_number() OVER (PARTITION BY role_option ORDER BY total DESC, skill)::INT AS rank
    FROM (${lookback_filter})
    JOIN options ON role_option = 'All roles' OR contains(lower(role), lower(role_option))
    GROUP BY role_option, skill
    QUALIFY rank <= 20
)
SELECT *, row_number() OVER (PARTITION BY role_option ORDER BY total, skill)::INT AS bar_position
FROM leaders
