-- The state report with all columns of its listings.
SELECT l.*, p.city, p.county,
       count(*) OVER (PARTITION BY l.state, address) > 1 AS is_duplicate,
       rank() OVER (PARTITION BY l.state ORDER BY address) AS address_rank
FROM ${usable_listings} l
JOIN zip_places p ON l.state = p.state AND l.zip_code = p.zip_code
