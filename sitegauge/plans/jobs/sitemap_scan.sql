-- The summaries of the scans of sitemaps.
SELECT planned_summaries.*
FROM planned_summaries JOIN scan_validation USING (scan_id)
WHERE source = 'sitemap'
