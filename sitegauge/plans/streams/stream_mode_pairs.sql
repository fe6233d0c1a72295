-- Desktop and mobile results of one page and run that arrived within a day of each other.
SELECT desktop.report_id AS desktop_report_id, mobile.report_id AS mobile_report_id,
       scan_id, requested_url, run_iteration,
       desktop.performance_score AS desktop_score, mobile.performance_score AS mobile_score
FROM result_details AS desktop
JOIN result_details AS mobile USING (scan_id, requested_url, run_iteration)
WHERE desktop.mode = 'desktop' AND mobile.mode = 'mobile' AND requested_url <> ''
  AND abs(epoch_us(desktop.arrived_at) - epoch_us(mobile.arrived_at)) <= 86400e6
