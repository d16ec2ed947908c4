-- The rows of the cleanup job's report. Its byte counts follow the files and are not stated here.
SELECT table_name, rows_before, rows_before - rows_after AS rows_deleted, rows_after
FROM (
    SELECT
        *,
        CASE table_name
            WHEN 'jobs' THEN (SELECT count(*) FROM (${purge_jobs}))
            WHEN 'api_usage_logs' THEN (SELECT count(*) FROM (${purge_logs}))
            ELSE rows_before
        END AS rows_after
    FROM (${stored_row_counts})
)
