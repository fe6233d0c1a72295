-- The drained stream holds every result once.
SELECT * FROM report_results
