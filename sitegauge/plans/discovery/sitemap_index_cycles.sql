-- The indexes on a cycle, from the full closure of the links.
WITH RECURSIVE links AS (SELECT sitemap_url, loc FROM sitemap_entries WHERE kind = 'index'),
reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.sitemap_url, links.loc FROM reach JOIN links ON links.sitemap_url = reach.loc
)
SELECT there.sitemap_url, min(there.loc) AS cycle_root, count(*) AS cycle_size,
       there.sitemap_url IN (SELECT loc FROM links WHERE loc = sitemap_url) AS links_to_self
FROM reach AS there
JOIN reach AS back ON back.sitemap_url = there.loc AND back.loc = there.sitemap_url
GROUP BY there.sitemap_url
