SELECT url, page_id, fetched_at, html FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM crawl_pages WHERE status = 200)
WHERE rn = 1
