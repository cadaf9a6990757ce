SELECT state, profile_url, card_id,
       row_number() OVER (PARTITION BY state ORDER BY city_pos, industry_pos, card_pos, card_id) - 1
           AS queue_pos
FROM ${first_cards}
ANTI JOIN visited_profiles USING (state, profile_url)
