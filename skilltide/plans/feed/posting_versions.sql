WITH per_snapshot AS (
    SELECT * FROM (${feed_normalize})
    QUALIFY row_number() OVER (PARTITION BY external_id, fetched_at ORDER BY page_id, feed_pos) = 1
),
compared AS (
    SELECT
        *,
        row_number() OVER w = 1 AS is_first,
        list_where(
            ['title', 'location', 'salary_min', 'salary_max', 'description'],
            [
                title IS DISTINCT FROM lag(title) OVER w,
                location IS DISTINCT FROM lag(location) OVER w,
                salary_min IS DISTINCT FROM lag(salary_min) OVER w,
                salary_max IS DISTINCT FROM lag(salary_max) OVER w,
                description IS DISTINCT FROM lag(description) OVER w
            ]
        ) AS differences
    FROM per_snapshot
    WINDOW w AS (PARTITION BY external_id ORDER BY fetched_at)
)
SELECT
    external_id,
    (row_number() OVER v)::INT AS version,
    fetched_at AS valid_from,
    lead(fetched_at) OVER v AS valid_to,
    title,
    salary_min,
    salary_max,
    if(is_first, [], differences) AS changed
FROM compared
WHERE is_first OR len(differences) > 0
WINDOW v AS (PARTITION BY external_id ORDER BY fetched_at)
