SELECT state, profile_url, card_id, search_city, industry, sightings FROM ${first_cards}
