SELECT state, profile_url, card_id, search_city, industry, seen_at AS first_seen_at
FROM search_cards
WHERE profile_url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY state, profile_url ORDER BY seen_at, card_id) = 1
