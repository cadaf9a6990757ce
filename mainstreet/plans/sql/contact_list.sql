SELECT state, email,
       count(DISTINCT profile_url) OVER (PARTITION BY state, email) AS businesses,
       listing_id, business_name, phone_number
FROM ${stored_emails}
QUALIFY row_number() OVER (
    PARTITION BY state, email ORDER BY harvested_at DESC, listing_id DESC
) = 1
