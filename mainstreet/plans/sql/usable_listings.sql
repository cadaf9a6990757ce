-- The listings that have an address, and a name or a phone number.
SELECT *
FROM ${listings_with_zip}
WHERE address IS NOT NULL AND (business_name IS NOT NULL OR phone_number IS NOT NULL)
