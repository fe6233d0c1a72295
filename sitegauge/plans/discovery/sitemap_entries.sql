-- What each current sitemap lists, and how often.
SELECT sitemap_url, kind, loc, count(*) AS times_listed FROM current_entries GROUP BY ALL
