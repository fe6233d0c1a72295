-- The summaries of the scans of URL lists.
SELECT planned_summaries.*
FROM planned_summaries JOIN scan_validation USING (scan_id)
WHERE source = 'list'
