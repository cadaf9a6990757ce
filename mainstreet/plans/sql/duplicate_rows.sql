SELECT listing_id, state, address, business_name, phone_number, city, county,
       count(*) OVER same_address AS group_rows,
       count(DISTINCT business_name) OVER same_address AS group_names,
       min(listing_id) OVER same_address AS first_listing_id
FROM ${report_rows}
WHERE is_duplicate
WINDOW same_address AS (PARTITION BY state, address)
