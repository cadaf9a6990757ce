SELECT state,
       trim(regexp_replace(translate(lower(address), '.,', '  '), '[\t-\r\x{85}\p{Z}]+', ' ', 'g'))
           AS address_key,
       count(*) AS spellings,
       sum(listings)::BIGINT AS row_count,
       first(address ORDER BY listings DESC, address) AS usual_address
FROM (SELECT state, address, count(*) AS listings FROM ${usable_listings} GROUP BY ALL)
GROUP BY state, address_key
HAVING spellings > 1
