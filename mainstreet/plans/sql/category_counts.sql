SELECT industry, category, count(*) AS listing_rows, count(DISTINCT profile_url) AS businesses
FROM ${listed_categories}
GROUP BY industry, category
