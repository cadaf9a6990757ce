-- Each category that a usable listing lists, once per listing.
SELECT DISTINCT listing_id, profile_url, industry, category
FROM (
    SELECT *, regexp_replace(piece, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
                  AS category
    FROM ${usable_listings}, unnest(string_split(additional_info, ',')) AS pieces(piece)
    WHERE NOT regexp_matches(additional_info, '\n|[.!?]$')
)
WHERE category <> ''
