SELECT listing_id, state, address, city, county, is_duplicate,
       CASE WHEN is_old THEN 'flagged' ELSE 'added' END AS change
FROM (SELECT *, loaded_at < TIMESTAMPTZ '2025-03-24 00:00:00+00' AS is_old FROM ${report_rows})
QUALIFY NOT is_old
     OR (is_duplicate AND count(*) FILTER (is_old) OVER (PARTITION BY state, address) = 1)
