SELECT state, address, count(*) AS row_count, count(DISTINCT profile_url) AS profiles,
       row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, address) AS count_rank
FROM ${report_rows}
GROUP BY state, address
