-- The rows of `postings`, which the including statement defines, with their role and skills.
SELECT
    postings.*,
    coalesce(titles.role, 'other') AS role,
    coalesce(descriptions.skills, []) AS skills
FROM postings
LEFT JOIN (
    SELECT title, arg_min(role, rule_no) AS role
    FROM (SELECT DISTINCT title FROM postings)
    JOIN role_rules ON regexp_matches(lower(title), pattern)
    GROUP BY title
) AS titles USING (title)
LEFT JOIN (
    SELECT description, list(term ORDER BY term_no) AS skills
    FROM (SELECT DISTINCT description, lower(description) AS lowered FROM postings)
    JOIN skill_terms ON ${has_whole_word}
    GROUP BY description
) AS descriptions USING (description)
