-- Each website URL's latest fetch that returned HTML.
SELECT *
FROM website_pages
WHERE html IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
