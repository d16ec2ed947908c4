-- The feed days, numbered from 1, on which each posting is listed.
SELECT *, dense_rank() OVER (ORDER BY day) AS day_no
FROM (SELECT DISTINCT external_id, day FROM (${dated_listings}))
