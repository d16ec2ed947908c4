SELECT request_id, key_hash FROM (${resolved_requests})
