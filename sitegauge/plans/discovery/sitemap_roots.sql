-- The sitemaps that each scan's robots file names, else the two usual paths.
WITH robots_lines AS (
    SELECT scan_id, base, site_root,
           unnest(regexp_split_to_array(body, '[\n-\r\x1c-\x1e\x85\x{2028}\x{2029}]')) AS line
    FROM site_bases JOIN latest_responses ON url = robots_url
    WHERE status < 400
),
links AS (
    SELECT scan_id,
           regexp_replace(line[9:],
                          '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g') AS link,
           CASE WHEN link = '' THEN base
                WHEN regexp_matches(link, '^[A-Za-z][A-Za-z0-9+.-]*:') THEN link
                WHEN link LIKE '//%' THEN split_part(base, '//', 1) || link
                WHEN link LIKE '/%' THEN site_root || link
                WHEN link LIKE '?%' OR link LIKE '#%' THEN base || link
                WHEN base = site_root THEN base || '/' || link
                ELSE regexp_replace(base, '[^/]*$', '') || link END AS merged,
           regexp_extract(merged, '^([^/]*(?://[^/?#]*)?)([^?#]*)(.*)', ['head', 'path', 'tail'])
               AS parts
    FROM robots_lines
    WHERE lower(line) LIKE 'sitemap:%'
),
named AS (
    SELECT DISTINCT scan_id,
           if(link LIKE 'http%', link, parts.head || list_reduce(
               regexp_extract_all(parts.path, '/[^/]*'),
               lambda path, step: CASE step WHEN '/.' THEN path
                                            WHEN '/..' THEN regexp_replace(path, '/[^/]*$', '')
                                            ELSE path || step END,
               '') || parts.tail) AS sitemap_url
    FROM links
)
SELECT *, 'robots' AS origin FROM named
UNION ALL
SELECT scan_id, rtrim(base, '/') || unnest(['/sitemap.xml', '/sitemap_index.xml']), 'fallback'
FROM site_bases ANTI JOIN named USING (scan_id)
