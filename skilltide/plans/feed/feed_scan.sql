SELECT
    page_id,
    feed_pos,
    fetched_at,
    CASE
        WHEN json_type(item) = 'VARCHAR' THEN 'string'
        WHEN json_type(item) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(item))
    END AS kind,
    json_exists(item, '$.position') AS is_listing,
    item::VARCHAR AS item
FROM (${feed_elements})
