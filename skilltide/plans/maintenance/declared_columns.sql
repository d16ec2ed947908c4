-- The columns of the four stored tables.
SELECT * FROM (
    VALUES
        ('jobs', 'text', true, ['title']),
        ('jobs', 'text', false, ['external_id', 'company', 'location', 'currency']),
        ('jobs', 'text', false, ['description', 'source', 'url']),
        ('jobs', 'boolean', false, ['remote']),
        ('jobs', 'int', false, ['salary_min', 'salary_max']),
        ('jobs', 'date', false, ['scraped_at']),
        ('skills', 'text', true, ['skill', 'role']),
        ('skills', 'bigint', false, ['count']),
        ('skills', 'date', true, ['day']),
        ('api_keys', 'bigint', true, ['id']),
        ('api_keys', 'text', true, ['key_hash', 'email']),
        ('api_keys', 'text', false, ['name']),
        ('api_keys', 'timestamp', false, ['created_at', 'last_used']),
        ('api_keys', 'boolean', false, ['is_active']),
        ('api_keys', 'bigint', false, ['request_count']),
        ('api_usage_logs', 'bigint', false, ['key_id']),
        ('api_usage_logs', 'text', true, ['endpoint']),
        ('api_usage_logs', 'text', false, ['method']),
        ('api_usage_logs', 'int', false, ['status_code', 'response_ms']),
        ('api_usage_logs', 'timestamp', false, ['timestamp'])
) AS declared (target, type, is_required, names)
