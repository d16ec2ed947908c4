SELECT external_id, skills FROM (${tagged_jobs})
