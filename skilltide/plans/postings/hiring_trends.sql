WITH weeks AS (
    SELECT
        date_trunc('week', scraped_at)::DATE AS week_start,
        coalesce(role, 'All roles') AS role,
        count(*) AS postings,
        count(*) FILTER (remote) AS remote_postings,
        count(DISTINCT employer) AS companies
    FROM (${tagged_jobs}) AS tagged
    WHERE scraped_at IS NOT NULL
    GROUP BY week_start, ROLLUP (tagged.role)
)
SELECT weeks.*, weeks.postings - coalesce(earlier.postings, 0) AS change
FROM weeks
LEFT JOIN weeks AS earlier ON earlier.role = weeks.role AND earlier.week_start = weeks.week_start - 7
