SELECT listing_id, state, address, zip_code,
       CASE WHEN zip_code IS NULL THEN 'missing'
            WHEN length(zip_code) <> 5 THEN 'length'
            ELSE 'prefix' END AS reason
FROM ${usable_listings}
WHERE zip_code IS NULL OR zip_code NOT LIKE '9____'
