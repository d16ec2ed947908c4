-- Runs the cycles one by one. A purged posting stays in the state, marked, to keep its count.
WITH RECURSIVE cycles AS (
    SELECT
        fetched_at,
        row_number() OVER (ORDER BY fetched_at) AS cycle,
        timezone('UTC', fetched_at)::DATE - 90 AS cutoff
    FROM (SELECT DISTINCT fetched_at FROM feed_pages)
),
offers AS MATERIALIZED (
    SELECT fetched_at, external_id, {title: title, url: url, scraped_at: day} AS posting
    FROM (${dated_listings})
    QUALIFY row_number() OVER (PARTITION BY external_id, fetched_at ORDER BY page_id, feed_pos) = 1
),
state AS (
    SELECT
        0::BIGINT AS cycle,
        external_id,
        {title: title, url: url, scraped_at: scraped_at} AS posting,
        title IS NOT NULL AS is_stored,
        0::BIGINT AS times_purged
    FROM jobs
    FULL JOIN (SELECT DISTINCT external_id FROM offers) USING (external_id)
    UNION ALL
    SELECT cycle, external_id, posting, is_there AND NOT expires, times_purged + expires::INT
    FROM (
        SELECT *, is_there AND coalesce(posting.scraped_at < cutoff, false) AS expires
        FROM (
            SELECT
                cycles.cycle,
                cutoff,
                external_id,
                times_purged,
                if(is_stored, state.posting, offers.posting) AS posting,
                is_stored OR offers.posting IS NOT NULL AS is_there
            FROM state
            JOIN cycles ON cycles.cycle = state.cycle + 1
            LEFT JOIN offers USING (fetched_at, external_id)
        )
    )
)
SELECT external_id, posting.title, posting.url, posting.scraped_at, times_purged
FROM state
WHERE is_stored AND cycle = (SELECT count(*) FROM cycles)
