SELECT card_id, profile_url, seen_at, fetch_id, fetched_at
FROM search_cards
LEFT JOIN (SELECT * FROM directory_pages WHERE html IS NOT NULL)
  ON url = profile_url AND fetched_at BETWEEN seen_at AND seen_at + INTERVAL 24 HOUR
WHERE profile_url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY fetched_at, fetch_id) = 1
