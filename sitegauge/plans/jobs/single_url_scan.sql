-- The summaries of the scans of single pages.
SELECT planned_summaries.*
FROM planned_summaries JOIN scan_validation USING (scan_id)
WHERE source = 'single'
