WITH cards AS (
    SELECT *, seen_at > lag(seen_at) OVER in_time + INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT DISTINCT * FROM search_cards)
    WINDOW in_time AS (PARTITION BY state, search_city ORDER BY seen_at, card_id)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY state, search_city ORDER BY seen_at)
                  AS session
    FROM cards
)
SELECT state, search_city, min(seen_at) AS started_at, max(seen_at) AS ended_at,
       count(*) AS cards, max(industry_pos) AS last_industry_pos
FROM numbered
GROUP BY state, search_city, session
