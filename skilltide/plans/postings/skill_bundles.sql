WITH RECURSIVE mentions AS MATERIALIZED (SELECT external_id, skill FROM (${job_mentions})),
subsets AS (
    SELECT external_id, skill AS bundle, skill AS last, 1 AS size FROM mentions
    UNION ALL
    SELECT external_id, bundle || ',' || skill, skill, size + 1
    FROM subsets
    JOIN mentions USING (external_id)
    WHERE skill > last AND size < 5
)
SELECT bundle, size, count(*) AS postings, count(*) / (SELECT count(*) FROM jobs) AS support
FROM subsets
WHERE size >= 2
GROUP BY bundle, size
HAVING count(*) >= 5 AND count(*) * 100 >= (SELECT count(*) FROM jobs)
