SELECT skill, role, count, day FROM skills WHERE role ILIKE '%Engineer%'
