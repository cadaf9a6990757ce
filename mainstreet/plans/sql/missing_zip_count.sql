SELECT state,
       count(*) AS usable_rows,
       count(*) - count(zip_code) AS missing_zips,
       missing_zips / usable_rows AS missing_share
FROM ${usable_listings}
GROUP BY state
