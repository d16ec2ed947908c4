SELECT
    skill,
    sum(if(role = 'backend engineer', total, 0))::BIGINT AS backend_engineer,
    sum(if(role = 'data analyst', total, 0))::BIGINT AS data_analyst,
    sum(if(role = 'data engineer', total, 0))::BIGINT AS data_engineer,
    sum(if(role = 'data scientist', total, 0))::BIGINT AS data_scientist,
    sum(if(role = 'devops', total, 0))::BIGINT AS devops,
    sum(if(role = 'frontend engineer', total, 0))::BIGINT AS frontend_engineer,
    sum(if(role = 'fullstack', total, 0))::BIGINT AS fullstack,
    sum(if(role = 'ml engineer', total, 0))::BIGINT AS ml_engineer,
    sum(if(role = 'other', total, 0))::BIGINT AS other
FROM (${top_skills_per_role})
WHERE role IN (
    'backend engineer', 'data analyst', 'data engineer', 'data scientist', 'devops',
    'frontend engineer', 'fullstack', 'ml engineer', 'other'
)
GROUP BY skill
