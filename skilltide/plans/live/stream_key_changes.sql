WITH rotated_keys AS (
    SELECT key_hash, min(id) AS id
    FROM (${keys_register})
    WHERE is_active
        AND id NOT IN (SELECT id FROM api_keys WHERE created_at < TIMESTAMPTZ '2023-01-24 00:00:00Z')
    GROUP BY key_hash
),
judged AS (
    SELECT ts, status_code, if(ts < TIMESTAMPTZ '2024-01-24 00:00:00Z', r.key_id, k.id) AS key_id
    FROM (${resolved_requests}) AS r
    LEFT JOIN rotated_keys AS k USING (key_hash)
)
SELECT 'usage' AS report, key_id::VARCHAR AS label, count(*) AS value
FROM judged WHERE key_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'log', key_id::VARCHAR, count(*)
FROM judged WHERE key_id IS NOT NULL AND status_code = 200 GROUP BY ALL
UNION ALL
SELECT 'activation', id::VARCHAR, calls FROM (${stream_key_activation})
UNION ALL
SELECT 'refused', strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d %H'), count(*) - count(key_id)
FROM judged GROUP BY ALL
