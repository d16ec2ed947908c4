-- The top-level elements of the readable pages.
WITH arrays AS (
    SELECT page_id, fetched_at, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS items
    FROM (SELECT DISTINCT * FROM feed_pages)
)
SELECT page_id, generate_subscripts(items, 1) - 1 AS feed_pos, fetched_at, unnest(items) AS item
FROM arrays
