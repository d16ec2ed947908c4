SELECT * FROM jobs
UNION ALL BY NAME
SELECT * EXCLUDE (page_id, feed_pos, fetched_at, day), 'USD' AS currency, day AS scraped_at
FROM (${dated_listings})
WHERE external_id NOT IN (SELECT external_id FROM jobs)
QUALIFY row_number() OVER (PARTITION BY external_id ORDER BY fetched_at, page_id, feed_pos) = 1
