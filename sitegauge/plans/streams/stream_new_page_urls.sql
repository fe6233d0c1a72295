-- Each page with the first response that lists it.
SELECT loc AS url, response_id, responses.url AS sitemap_url, fetched_at
FROM response_entries JOIN responses USING (response_id)
WHERE kind = 'urlset' AND NOT is_asset
QUALIFY row_number() OVER (PARTITION BY loc ORDER BY response_id) = 1
