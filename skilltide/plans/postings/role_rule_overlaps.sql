WITH matches AS (
    SELECT *, min(rule_no) OVER (PARTITION BY title) AS winning_rule
    FROM (SELECT lower(title) AS title, count(*) AS n FROM jobs GROUP BY 1)
    JOIN role_rules ON regexp_matches(title, pattern)
)
SELECT
    winning_rule,
    rule_no AS matching_rule,
    sum(n)::BIGINT AS postings,
    count(*) AS titles,
    first(title ORDER BY n DESC, title) AS top_title
FROM matches
GROUP BY ALL
