-- The pages that each scan's sitemaps list.
SELECT scan_id, loc AS url, count(DISTINCT sitemap_url) AS sitemaps
FROM sitemap_tree JOIN current_entries USING (sitemap_url)
WHERE kind = 'urlset' AND NOT is_asset
GROUP BY ALL
