SELECT
    external_id,
    min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen,
    count(*) AS sightings,
    last(title ORDER BY fetched_at, page_id, feed_pos) AS latest_title,
    max(day) = max(max(day)) OVER () AS is_open
FROM (${dated_listings})
GROUP BY external_id
