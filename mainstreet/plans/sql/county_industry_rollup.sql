SELECT (3 - grouping(state) - grouping(county) - grouping(industry))::INT AS level,
       state, county, industry,
       count(*) AS report_rows,
       count(*) FILTER (is_duplicate) AS flagged_rows,
       count(DISTINCT profile_url) AS businesses,
       count(DISTINCT profile_url) FILTER (external_link IS NOT NULL) AS with_website
FROM ${report_rows}
GROUP BY ROLLUP (state, county, industry)
HAVING count(*) > 0
