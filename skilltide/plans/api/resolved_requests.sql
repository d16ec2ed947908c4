-- The distinct requests, with the digest of their key and, if it is an active one, its id.
SELECT hashed.*, api_keys.id AS key_id
FROM (
    SELECT DISTINCT
        *,
        sha256(regexp_replace(
            presented_key, '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g'
        )) AS key_hash
    FROM requests
) AS hashed
LEFT JOIN api_keys ON api_keys.key_hash = hashed.key_hash AND is_active
