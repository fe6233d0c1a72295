-- The pages of each current URL set, with the latest day that their entries state.
SELECT sitemap_url, loc AS url,
       max(try_cast(regexp_extract(lastmod, '^\d{4}-\d{2}-\d{2}') AS DATE)) AS modified_on
FROM current_entries
WHERE kind = 'urlset' AND NOT is_asset
GROUP BY ALL
