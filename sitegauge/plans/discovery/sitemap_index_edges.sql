-- The links from current indexes to the sitemaps that they list.
SELECT DISTINCT sitemap_url AS parent_url, loc AS child_url
FROM current_entries
WHERE kind = 'index'
