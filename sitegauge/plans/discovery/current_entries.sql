-- The entries of each URL's latest response.
SELECT url AS sitemap_url, response_entries.*
FROM latest_responses JOIN response_entries USING (response_id)
