WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY state, industry) AS profiles
    FROM (SELECT DISTINCT state, industry, profile_url FROM search_cards)
    WHERE profile_url IS NOT NULL
)
SELECT state, a.industry AS industry_a, b.industry AS industry_b,
       a.profiles AS profiles_a, b.profiles AS profiles_b,
       count(*) AS shared_profiles,
       count(*) / (a.profiles + b.profiles - count(*)) AS jaccard
FROM members a
JOIN members b USING (state, profile_url)
WHERE a.industry < b.industry
GROUP BY state, a.industry, b.industry, a.profiles, b.profiles
