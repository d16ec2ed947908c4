SELECT skill, total, bar_position FROM (${top_skills}) WHERE role_option = 'All roles'
