-- For each readable insert and column of its target: the JSON type given, and the value if it fits.
WITH cells AS (
    SELECT *, json_type(document, column_name) AS given, document ->> column_name AS content
    FROM (
        SELECT *, unnest(names) AS column_name, try_cast(payload AS JSON) AS document
        FROM pending_inserts
        JOIN (${declared_columns}) USING (target)
    )
    WHERE json_type(document) = 'OBJECT'
)
SELECT
    insert_id,
    target,
    column_name,
    is_required,
    given,
    CASE WHEN CASE type
        WHEN 'text' THEN given = 'VARCHAR'
        WHEN 'boolean' THEN given = 'BOOLEAN'
        WHEN 'int' THEN given LIKE '%BIGINT' AND try_cast(content AS INT) IS NOT NULL
        WHEN 'bigint' THEN given LIKE '%BIGINT' AND try_cast(content AS BIGINT) IS NOT NULL
        WHEN 'date' THEN regexp_full_match(content, '\d{4}-\d\d-\d\d')
            AND try_cast(content AS DATE) IS NOT NULL
        WHEN 'timestamp' THEN regexp_full_match(content, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
            AND try_cast(content AS TIMESTAMPTZ) IS NOT NULL
    END THEN content END AS value
FROM cells
