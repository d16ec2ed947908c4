WITH postings AS (SELECT *, nullif(trim(lower(company), ' '), '') AS employer FROM jobs)
${with_role_and_skills}
