SELECT
    skill,
    date_trunc('month', scraped_at)::DATE AS month,
    count(*) AS postings,
    count(DISTINCT employer) AS employers
FROM (${job_mentions})
WHERE scraped_at IS NOT NULL
GROUP BY ALL
