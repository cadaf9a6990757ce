WITH placed AS (SELECT * FROM ${report_rows} WHERE city IS NOT NULL)
SELECT state,
       (row_number() OVER (PARTITION BY state ORDER BY businesses DESC, city))::INT AS city_rank,
       city, businesses, businesses / in_state AS share
FROM (SELECT state, city, count(DISTINCT profile_url) AS businesses FROM placed GROUP BY ALL)
JOIN (SELECT state, count(DISTINCT profile_url) AS in_state FROM placed GROUP BY ALL) USING (state)
QUALIFY city_rank <= 10
