WITH spells AS MATERIALIZED (
    SELECT * FROM (${listing_spells}) QUALIFY first_day > min(first_day) OVER ()
),
closings AS (SELECT days_listed AS n, count(*) AS closed FROM spells WHERE NOT is_open GROUP BY n)
SELECT
    n AS days_listed,
    closed + outliving AS at_risk,
    closed,
    product(outliving / at_risk) OVER (ORDER BY n) AS still_listed
FROM (SELECT *, (SELECT count(*) FROM spells WHERE days_listed > n) AS outliving FROM closings)
