SELECT c.state, c.search_city, c.industry,
       count(DISTINCT c.card_id) AS cards,
       count(DISTINCT c.profile_url) AS profiles,
       count(DISTINCT won.card_id) AS new_profiles,
       sum(count(won.card_id)) OVER (PARTITION BY c.state, c.search_city) = 0 AS city_is_empty
FROM search_cards c
LEFT JOIN ${first_cards} won ON c.card_id = won.card_id
GROUP BY c.state, c.search_city, c.industry
