WITH postings AS MATERIALIZED (SELECT * FROM (${dated_listings}))
${with_role_and_skills}
