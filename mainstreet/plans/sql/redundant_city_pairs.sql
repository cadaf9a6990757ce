WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY state, search_city) AS profiles
    FROM (SELECT DISTINCT state, search_city, profile_url FROM search_cards)
    WHERE profile_url IS NOT NULL
)
SELECT state, a.search_city AS city_a, b.search_city AS city_b,
       count(*) AS shared_profiles,
       count(*) / (a.profiles + b.profiles - count(*)) AS jaccard
FROM members a
JOIN members b USING (state, profile_url)
WHERE a.search_city < b.search_city
GROUP BY state, a.search_city, b.search_city, a.profiles, b.profiles
HAVING jaccard >= 0.5
