SELECT term AS skill, count(external_id) AS postings
FROM skill_terms
LEFT JOIN (${job_mentions}) ON skill = term AND scraped_at >= DATE '2024-01-30' - 30
GROUP BY term
