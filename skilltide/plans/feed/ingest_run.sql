SELECT
    day,
    count(*) FILTER (kind = 'posting') AS postings,
    count(*) FILTER (kind = 'count') AS skill_rows,
    coalesce(sum(count), 0)::BIGINT AS mentions,
    count(*) FILTER (kind = 'reject') AS rejected
FROM (
    SELECT day, 'count' AS kind, count FROM (${skills_upsert})
    UNION ALL SELECT scraped_at, 'posting', NULL FROM (${jobs_insert_new})
    UNION ALL SELECT timezone('UTC', fetched_at)::DATE, 'reject', NULL FROM (${feed_rejects})
)
WHERE day IS NOT NULL
GROUP BY day
