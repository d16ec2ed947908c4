WITH RECURSIVE mentions AS MATERIALIZED (${custom_mentions}),
links AS MATERIALIZED (
    SELECT a.skill, b.skill AS neighbour, count(*) AS weight
    FROM mentions AS a
    JOIN mentions AS b ON a.external_id = b.external_id AND a.skill <> b.skill
    GROUP BY ALL
),
nodes AS MATERIALIZED (
    SELECT skill, count(*) AS neighbours, sum(weight)::BIGINT AS strength, count(*) OVER () AS n
    FROM links
    GROUP BY skill
),
scores AS (
    SELECT 0 AS iteration, skill, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, neighbour, 0.15 / n + 0.85 * sum(score * weight / strength)
    FROM scores
    JOIN nodes USING (skill)
    JOIN links USING (skill)
    WHERE iteration < 20
    GROUP BY iteration, neighbour, n
)
SELECT skill, neighbours, strength, score FROM nodes JOIN scores USING (skill) WHERE iteration = 20
