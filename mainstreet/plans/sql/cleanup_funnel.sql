SELECT state, input_rows, identified,
       coalesce(usable, 0) AS usable,
       coalesce(with_zip, 0) AS with_zip,
       coalesce(matched, 0) AS matched,
       coalesce(report_rows, 0) AS report_rows,
       coalesce(flagged_rows, 0) AS flagged_rows
FROM (
    SELECT state, count(*) AS input_rows, count(coalesce(business_name, phone_number)) AS identified
    FROM listings
    GROUP BY state
)
LEFT JOIN (
    SELECT state, count(*) AS usable, count(zip_code) AS with_zip
    FROM ${usable_listings}
    GROUP BY state
) USING (state)
LEFT JOIN (
    SELECT state, count(DISTINCT listing_id) AS matched, count(*) AS report_rows,
           count(*) FILTER (is_duplicate) AS flagged_rows
    FROM ${report_rows}
    GROUP BY state
) USING (state)
