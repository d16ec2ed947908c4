-- Every listing, with its salaries as integers and the first reason to reject it, if any.
WITH salaries AS (
    SELECT
        *,
        list_transform(
            [item -> '$.salary_min', item -> '$.salary_max'],
            lambda s: {
                is_blank: s IS NULL
                    OR s::VARCHAR IN ('null', 'false', '""', '[]', '{}')
                    OR coalesce(try_cast(s::VARCHAR AS DOUBLE) = 0, false),
                amount: CASE
                    WHEN regexp_full_match(s ->> '$', '[+-]?[0-9]+') THEN try_cast(s ->> '$' AS INT)
                    ELSE try_cast(round(try_cast(s::VARCHAR AS DOUBLE)) AS INT)
                END
            }
        ) AS salaries
    FROM (${feed_elements})
    WHERE json_exists(item, '$.position')
)
SELECT
    *,
    CASE
        WHEN json_type(item, '$.position') <> 'VARCHAR' THEN 'position'
        WHEN json_type(item, '$.description') <> 'VARCHAR' THEN 'description'
        WHEN json_type(item, '$.tags') <> 'ARRAY' THEN 'tags'
        WHEN len(list_filter(json_type(item, '$.tags[*]'), lambda t: t <> 'VARCHAR')) > 0 THEN 'tags'
        WHEN len(list_filter(salaries, lambda s: NOT s.is_blank AND s.amount IS NULL)) > 0
            THEN 'salary'
    END AS reason
FROM salaries
