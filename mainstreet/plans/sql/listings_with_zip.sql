-- Every listing with the ZIP code that ends its address, if any.
SELECT *, nullif(regexp_extract(address, '([0-9]{5}(-[0-9]{4})?)\n?$', 1), '') AS zip_code
FROM listings
