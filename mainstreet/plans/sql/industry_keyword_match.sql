WITH terms AS (
    SELECT industry, industry_pos, lower(unnest(list_append(keywords, industry))) AS term
    FROM industry_terms
), hits AS (
    SELECT DISTINCT listing_id, t.industry AS hit, industry_pos
    FROM listings
    JOIN terms t
      ON term <> ''
     AND (contains(lower(business_name), term) OR contains(lower(additional_info), term))
)
SELECT listing_id, industry,
       coalesce(string_agg(hit, '|' ORDER BY industry_pos), '') AS matched,
       CASE WHEN bool_or(hit = industry) THEN 'confirmed'
            WHEN count(hit) > 0 THEN 'other'
            ELSE 'unknown' END AS verdict
FROM ${usable_listings}
LEFT JOIN hits USING (listing_id)
GROUP BY listing_id, industry
