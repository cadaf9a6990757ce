WITH last_attempts AS (
    SELECT url, status AS last_status
    FROM website_pages
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT a.url, fetch_id, fetched_at, coalesce(final_url, page.url) AS landing_url,
       length(html)::INT AS html_length, last_status
FROM last_attempts a
LEFT JOIN ${current_website_pages} page ON a.url = page.url
