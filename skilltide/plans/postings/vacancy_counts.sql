SELECT skill, count(*) AS postings, count(DISTINCT group_id) AS vacancies
FROM (${job_mentions})
JOIN (${repost_groups}) USING (external_id)
GROUP BY skill
