WITH calls AS MATERIALIZED (
    SELECT
        request_id,
        timezone('UTC', ts)::DATE AS as_of,
        coalesce(q_weeks, 4) AS lookback,
        coalesce(q_limit, 15) AS n,
        coalesce(q_role, '') AS term,
        CASE
            WHEN presented_key IS NULL THEN 422
            WHEN key_id IS NULL THEN 401
            WHEN lookback NOT BETWEEN 1 AND 52 OR n NOT BETWEEN 1 AND 50 THEN 422
            ELSE 200
        END AS status
    FROM (${resolved_requests})
    WHERE endpoint = '/v1/skills/trending' AND method = 'GET'
),
sums AS (
    SELECT as_of, lookback, term, skill, coalesce(sum(count), 0)::BIGINT AS total
    FROM (SELECT DISTINCT as_of, lookback, term FROM calls WHERE status = 200)
    JOIN (SELECT DISTINCT role FROM skills) AS roles
        ON roles.role ILIKE '%' || term || '%' ESCAPE '\'
    JOIN skills ON skills.role = roles.role AND day BETWEEN as_of - lookback AND as_of
    GROUP BY ALL
),
rankings AS (
    SELECT
        as_of,
        lookback,
        term,
        list(skill ORDER BY total DESC, skill) AS names,
        list(total ORDER BY total DESC, skill) AS totals
    FROM sums
    GROUP BY ALL
)
SELECT
    request_id,
    status,
    CASE WHEN status = 200 THEN coalesce(names[:n], []) END AS top_skills,
    CASE WHEN status = 200 THEN coalesce(totals[:n], []) END AS top_counts
FROM calls
LEFT JOIN rankings USING (as_of, lookback, term)
