SELECT listing_id, state,
       row_number() OVER (PARTITION BY state ORDER BY source_file, row_pos) - 1 AS row_index
FROM listings
