-- Every sitemap that a scan reaches, by trying all routes that visit no sitemap twice.
WITH RECURSIVE routes AS (
    SELECT scan_id, sitemap_url, [sitemap_url] AS route FROM sitemap_roots
    UNION ALL
    SELECT scan_id, loc, list_append(route, loc)
    FROM routes JOIN sitemap_entries USING (sitemap_url)
    WHERE kind = 'index' AND NOT list_contains(route, loc)
)
SELECT scan_id, sitemap_url, min(len(route) - 1)::INT AS depth FROM routes GROUP BY ALL
