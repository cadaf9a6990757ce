-- Each state's profiles at their first card in visiting order.
SELECT *, count(DISTINCT card_id) OVER (PARTITION BY state, profile_url) AS sightings
FROM search_cards
WHERE profile_url IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY state, profile_url ORDER BY city_pos, industry_pos, card_pos, card_id
) = 1
