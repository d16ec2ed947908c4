SELECT request_id, key_hash, key_id IS NOT NULL AS authorized, key_id FROM (${resolved_requests})
