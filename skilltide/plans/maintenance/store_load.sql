SELECT
    table_name,
    rows_before,
    count(pending_inserts.insert_id) AS offered,
    count(refused.insert_id) AS rejected,
    rows_before + offered - rejected AS rows_after
FROM (${stored_row_counts})
LEFT JOIN pending_inserts ON target = table_name
LEFT JOIN (SELECT DISTINCT insert_id FROM (${constraint_violations})) AS refused USING (insert_id)
GROUP BY table_name, rows_before
