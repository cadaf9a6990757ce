SELECT listing_id, l.state, business_name, address, l.zip_code, p.zip_code AS zip5, city, county,
       count(*) OVER (PARTITION BY l.state, address) > 1 AS is_duplicate
FROM ${usable_listings} l
JOIN zip_places p ON l.state = p.state AND left(l.zip_code, 5) = p.zip_code
