SELECT
    page_id,
    feed_pos,
    fetched_at,
    'board-' || if(json_exists(item, '$.id'), coalesce(item ->> '$.id', 'None'), '') AS external_id,
    item ->> '$.position' AS title,
    if(json_exists(item, '$.company'), item ->> '$.company', '') AS company,
    if(json_exists(item, '$.location'), item ->> '$.location', 'Remote') AS location,
    true AS remote,
    if(salaries[1].is_blank, NULL, salaries[1].amount) AS salary_min,
    if(salaries[2].is_blank, NULL, salaries[2].amount) AS salary_max,
    concat(item ->> '$.description', ' ', array_to_string(item ->> '$.tags[*]', ' ')) AS description,
    'board' AS source,
    if(json_exists(item, '$.url'), item ->> '$.url', '') AS url
FROM (${screened_listings})
WHERE reason IS NULL
