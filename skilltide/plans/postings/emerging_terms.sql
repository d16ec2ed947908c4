WITH dated AS (
    SELECT description, scraped_at >= DATE '2024-01-30' - 30 AS is_recent
    FROM jobs
    WHERE scraped_at IS NOT NULL
),
words AS (
    SELECT
        word,
        count(*) FILTER (is_recent) AS recent,
        count(*) FILTER (NOT is_recent) AS earlier,
        (SELECT count(*) FROM dated WHERE is_recent) AS all_recent,
        (SELECT count(*) FROM dated WHERE NOT is_recent) AS all_earlier
    FROM (
        SELECT
            is_recent,
            unnest(list_distinct(regexp_extract_all(lower(description), '[\p{L}\p{N}_]+'))) AS word
        FROM dated
    )
    GROUP BY word
)
SELECT
    word,
    recent,
    earlier,
    ((recent + 1) / (all_recent + 1)) / ((earlier + 1) / (all_earlier + 1)) AS growth
FROM words
WHERE regexp_matches(word, '\p{L}')
    AND word NOT IN (SELECT term FROM skill_terms)
    AND recent >= 5
    AND recent * 200 >= all_recent
    AND (recent + 1) * (all_earlier + 1) >= 2 * (earlier + 1) * (all_recent + 1)
