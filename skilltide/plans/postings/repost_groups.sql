WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.external_id, b.external_id AS neighbour
    FROM jobs AS a JOIN jobs AS b USING (url)
    WHERE url <> ''
    UNION
    SELECT a.external_id, b.external_id
    FROM jobs AS a JOIN jobs AS b USING (company, title, description)
    WHERE company <> '' AND title <> '' AND description <> ''
),
reachable AS (
    SELECT external_id AS origin, external_id FROM jobs
    UNION
    SELECT origin, neighbour FROM reachable JOIN links USING (external_id)
)
SELECT
    origin AS external_id,
    min(jobs.external_id) AS group_id,
    count(*) AS group_size,
    min(scraped_at) AS first_seen
FROM reachable
JOIN jobs USING (external_id)
GROUP BY origin
