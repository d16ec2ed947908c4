-- The custom skills of each posting.
SELECT DISTINCT external_id, skill
FROM (SELECT external_id, lower(description) AS lowered FROM jobs)
JOIN (SELECT lower(term) AS term, skill FROM custom_terms WHERE term <> '' AND skill <> '')
    ON ${has_whole_word}
