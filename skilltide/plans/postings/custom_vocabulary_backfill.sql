SELECT skill, role, scraped_at AS day, count(*) AS count
FROM (${custom_mentions})
JOIN (${tagged_jobs}) USING (external_id)
WHERE scraped_at IS NOT NULL
GROUP BY ALL
