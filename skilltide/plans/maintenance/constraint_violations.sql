WITH cells AS MATERIALIZED (${offered_values}),
unique_keys AS (
    SELECT insert_id, target, column_name, [value] AS key
    FROM cells
    WHERE column_name IN ('external_id', 'id', 'key_hash') AND value IS NOT NULL
    UNION ALL
    SELECT insert_id, target, 'skill,role,day', list(value ORDER BY column_name DESC)
    FROM cells
    WHERE column_name IN ('skill', 'role', 'day')
    GROUP BY insert_id, target
    HAVING count(value) = 3
    UNION ALL SELECT NULL, 'jobs', 'external_id', [external_id] FROM jobs
    UNION ALL SELECT NULL, 'skills', 'skill,role,day', [skill, role, day::VARCHAR] FROM skills
    UNION ALL SELECT NULL, 'api_keys', 'id', [id::VARCHAR] FROM api_keys
    UNION ALL SELECT NULL, 'api_keys', 'key_hash', [key_hash] FROM api_keys
)
SELECT insert_id, 'unreadable' AS rule, '' AS column_name, target
FROM pending_inserts
WHERE insert_id NOT IN (SELECT insert_id FROM cells)
UNION ALL
SELECT insert_id, 'type', column_name, target FROM cells WHERE given <> 'NULL' AND value IS NULL
UNION ALL
SELECT insert_id, 'not_null', column_name, target
FROM cells
WHERE is_required AND coalesce(given, 'NULL') = 'NULL'
UNION ALL
SELECT insert_id, 'unique', column_name, target
FROM unique_keys
QUALIFY insert_id IS NOT NULL
    AND row_number() OVER (PARTITION BY column_name, key ORDER BY insert_id NULLS FIRST) > 1
UNION ALL
SELECT insert_id, 'foreign_key', column_name, target
FROM cells
WHERE column_name = 'key_id' AND value IS NOT NULL AND value NOT IN (SELECT id::VARCHAR FROM api_keys)
