SELECT regexp_replace(
           lower(regexp_extract(coalesce(final_url, external_link), '://([^/?#]*)', 1)),
           '^www\.', ''
       ) AS host,
       count(DISTINCT profile_url) AS businesses,
       count(DISTINCT state) AS states,
       count(DISTINCT address) AS addresses
FROM ${usable_listings}
LEFT JOIN ${current_website_pages} ON url = external_link
GROUP BY 1
HAVING host <> '' AND businesses > 1
