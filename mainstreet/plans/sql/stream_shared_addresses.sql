SELECT state, address, count(*) AS businesses, list(since ORDER BY since)[2] AS shared_since
FROM (
    SELECT state, address, profile_url, min(harvested_at) AS since
    FROM ${usable_listings}
    GROUP BY ALL
)
GROUP BY state, address
HAVING businesses > 1
