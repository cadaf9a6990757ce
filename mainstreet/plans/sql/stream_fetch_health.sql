SELECT time_bucket(INTERVAL 1 HOUR, fetched_at) AS hour_start, kind,
       count(*) AS fetches,
       count(*) - count(html) AS failures,
       count(*) - count(status) AS timeouts,
       max(elapsed_ms) AS max_elapsed_ms
FROM (SELECT DISTINCT * FROM directory_pages)
GROUP BY hour_start, kind
