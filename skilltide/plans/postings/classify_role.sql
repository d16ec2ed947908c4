SELECT external_id, role FROM (${tagged_jobs})
