WITH pages AS (
    SELECT
        fetched_at,
        count(*) AS pages,
        count(*) FILTER (
            CASE WHEN json_valid(body) THEN json_type(body) <> 'ARRAY' ELSE true END
        ) AS unreadable_pages
    FROM (SELECT DISTINCT * FROM feed_pages)
    GROUP BY ALL
),
elements AS (SELECT fetched_at, count(*) AS elements FROM (${feed_elements}) GROUP BY ALL),
rejects AS (SELECT fetched_at, count(*) AS rejected FROM (${feed_rejects}) GROUP BY ALL)
SELECT
    fetched_at,
    pages,
    unreadable_pages,
    coalesce(elements, 0) AS elements,
    coalesce(rejected, 0) AS rejected,
    count(external_id) AS accepted,
    count(DISTINCT external_id) AS postings,
    count(*) FILTER (len(skills) = 0) AS without_skill,
    count(*) FILTER (role = 'other') AS without_role
FROM pages
LEFT JOIN elements USING (fetched_at)
LEFT JOIN rejects USING (fetched_at)
LEFT JOIN (${tagged_listings}) USING (fetched_at)
GROUP BY ALL
