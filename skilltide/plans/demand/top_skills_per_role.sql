SELECT * FROM (${skills_by_role}) WHERE rank <= 8
