-- The drained stream holds the averages over all reports.
SELECT * FROM scan_mode_averages
