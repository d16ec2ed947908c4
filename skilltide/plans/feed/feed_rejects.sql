SELECT page_id, feed_pos, fetched_at, reason, item::VARCHAR AS item
FROM (${screened_listings})
WHERE reason IS NOT NULL
