WITH cells AS (
    SELECT state, field,
           CASE WHEN NOT regexp_full_match(value, '[\t-\r\x{85}\p{Z}]*')
                 AND NOT (field = 'emails' AND value = '[]') THEN value END AS filled
    FROM listings
    UNPIVOT INCLUDE NULLS (value FOR field IN (
        industry, business_name, address, external_link, phone_number,
        additional_info, emails, business_hours
    ))
)
SELECT state, field, count(*) AS total_rows, count(filled) AS filled_rows,
       count(DISTINCT filled) AS distinct_values, max(length(filled))::INT AS max_length
FROM cells
GROUP BY state, field
