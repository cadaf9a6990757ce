WITH split AS (
    SELECT listing_id,
           unnest(regexp_extract(
               address, '(?s)^(.*), ([A-Za-z]{2}) ([0-9]{5})(?:-[0-9]{4})?$',
               ['head', 'code', 'zip5']
           ))
    FROM ${usable_listings}
)
SELECT listing_id,
       nullif(regexp_replace(
           left(head, length(head) - coalesce(length(city), 0)),
           '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '') AS street,
       city AS town, lower(code) AS address_state, zip5
FROM split
LEFT JOIN zip_places
  ON state = lower(code) AND zip_code = zip5 AND city <> ''
 AND (lower(head) = lower(city) OR ends_with(lower(head), ' ' || lower(city)))
WHERE zip5 <> ''
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY length(city) DESC, city) = 1
