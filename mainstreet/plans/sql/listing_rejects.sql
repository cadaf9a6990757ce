WITH rejected AS (
    SELECT *, (SELECT min(p.state) FROM zip_places p WHERE p.zip_code = l.zip_code) AS elsewhere
    FROM ${listings_with_zip} l
    WHERE listing_id NOT IN (SELECT listing_id FROM ${report_rows})
)
SELECT listing_id, state, zip_code,
       CASE WHEN business_name IS NULL AND phone_number IS NULL THEN 'unidentified'
            WHEN address IS NULL THEN 'no_address'
            WHEN zip_code IS NULL THEN 'no_zip'
            WHEN length(zip_code) = 10 THEN 'zip_plus_four'
            WHEN elsewhere IS NOT NULL THEN 'other_state'
            ELSE 'unknown_zip' END AS reason,
       CASE WHEN reason = 'other_state' THEN elsewhere END AS zip_state
FROM rejected
