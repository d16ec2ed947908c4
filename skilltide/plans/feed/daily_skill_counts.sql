SELECT fetched_at, skill, role, day, count(*) AS count
FROM (SELECT *, unnest(skills) AS skill FROM (${tagged_listings}))
GROUP BY ALL
