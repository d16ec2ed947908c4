WITH filled AS (
    SELECT insert_id, target, map(list(column_name), list(if(given IS NULL, fallback, value))) AS row
    FROM (${offered_values})
    JOIN (
        VALUES
            ('remote', 'false'),
            ('currency', 'USD'),
            ('scraped_at', '2024-01-30'),
            ('count', '0'),
            ('created_at', '2024-01-30T12:00:00Z'),
            ('is_active', 'true'),
            ('request_count', '0'),
            ('method', 'GET'),
            ('timestamp', '2024-01-30T12:00:00Z')
    ) AS fallbacks (column_name, fallback) USING (column_name)
    GROUP BY insert_id, target
)
SELECT
    insert_id,
    target,
    filled.row['remote']::BOOLEAN AS remote,
    filled.row['currency'] AS currency,
    filled.row['scraped_at']::DATE AS scraped_at,
    filled.row['count']::BIGINT AS count,
    filled.row['created_at']::TIMESTAMPTZ AS created_at,
    filled.row['is_active']::BOOLEAN AS is_active,
    filled.row['request_count']::BIGINT AS request_count,
    filled.row['method'] AS method,
    filled.row['timestamp']::TIMESTAMPTZ AS timestamp
FROM filled
