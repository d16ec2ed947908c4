SELECT * FROM api_keys
UNION ALL BY NAME
SELECT id, sha256(raw_key) AS key_hash, email, name, created_at, true AS is_active, 0 AS request_count
FROM registrations
WHERE raw_key IS NOT NULL
    AND email IS NOT NULL
    AND id NOT IN (SELECT id FROM api_keys)
    AND sha256(raw_key) NOT IN (SELECT key_hash FROM api_keys)
QUALIFY row_number() OVER (PARTITION BY raw_key ORDER BY id) = 1
