WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS holders
    FROM (SELECT DISTINCT profile_url, category FROM ${listed_categories})
)
SELECT a.category AS category_a, b.category AS category_b,
       count(*) AS together,
       count(*) / a.holders AS confidence,
       count(*) / a.holders * (SELECT count(DISTINCT profile_url) FROM held) / b.holders AS lift
FROM held a
JOIN held b ON a.profile_url = b.profile_url AND a.category <> b.category
GROUP BY a.category, b.category, a.holders, b.holders
HAVING together >= 3
