SELECT
    skill,
    role,
    count(*) AS sightings,
    count(DISTINCT external_id) AS postings,
    count(DISTINCT (external_id, day)) AS posting_days,
    count(*) / count(DISTINCT external_id) AS inflation
FROM (SELECT *, unnest(skills) AS skill FROM (${tagged_listings}))
GROUP BY ALL
