SELECT state, profile_url, listing_id,
       industry, business_name, address, external_link, phone_number,
       additional_info, emails, business_hours, harvested_at,
       min(harvested_at) OVER business AS first_harvested_at,
       count(*) OVER business AS harvests
FROM ${usable_listings}
WINDOW business AS (PARTITION BY state, profile_url)
QUALIFY row_number() OVER (business ORDER BY harvested_at DESC, listing_id DESC) = 1
