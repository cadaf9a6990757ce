WITH changes AS (
    SELECT *
    FROM ${usable_listings}
    QUALIFY [business_name, address, phone_number, external_link] IS DISTINCT FROM
        lag([business_name, address, phone_number, external_link])
            OVER (PARTITION BY state, profile_url ORDER BY harvested_at, listing_id)
)
SELECT state, profile_url, (row_number() OVER in_time)::INT AS version,
       business_name, address, phone_number, external_link,
       harvested_at AS valid_from, lead(harvested_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY state, profile_url ORDER BY harvested_at, listing_id)
