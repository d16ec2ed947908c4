SELECT
    term,
    day,
    coalesce(sum(count), 0)::BIGINT AS total,
    coalesce(sum(count) FILTER (skill = term), 0)::BIGINT AS exact_total
FROM (${lookback_filter})
JOIN skill_terms ON skill ILIKE '%' || term || '%' ESCAPE '\'
GROUP BY term, day
