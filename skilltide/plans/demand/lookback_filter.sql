SELECT skill, role, count, day FROM skills WHERE day >= DATE '2024-01-30' - 30
