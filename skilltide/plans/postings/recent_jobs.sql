SELECT
    external_id,
    row_number() OVER (ORDER BY scraped_at DESC NULLS LAST, external_id)::INT AS rank,
    role,
    title,
    company,
    location,
    url,
    scraped_at
FROM (${tagged_jobs})
WHERE role ILIKE '%backend%' AND list_contains(skills, 'rust')
QUALIFY rank <= 20
