SELECT *, unnest(skills) AS skill FROM (${tagged_jobs})
