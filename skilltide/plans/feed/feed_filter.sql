SELECT page_id, feed_pos, fetched_at, item FROM (${feed_scan}) WHERE is_listing
