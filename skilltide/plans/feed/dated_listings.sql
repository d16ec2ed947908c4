SELECT *, timezone('UTC', fetched_at)::DATE AS day FROM (${feed_normalize})
