-- The robots files and sitemaps that each scan could not get.
SELECT scan_id, role, url,
       CASE WHEN response_id IS NULL THEN 'not_fetched'
            WHEN status IS NULL THEN 'no_answer'
            ELSE 'http_error' END AS error,
       status
FROM (
    SELECT scan_id, 'robots' AS role, robots_url AS url FROM site_bases
    UNION ALL
    SELECT scan_id, 'sitemap', sitemap_url FROM sitemap_tree
)
LEFT JOIN latest_responses USING (url)
WHERE status IS NULL OR status >= 400
