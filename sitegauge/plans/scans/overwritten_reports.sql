-- Paths with more than one report.
SELECT report_path, count(DISTINCT report_id) AS writes,
       count(DISTINCT nullif(requested_url, '')) AS pages, max(report_id) AS kept_report_id,
       count(requested_url) > 0 AND arg_max(requested_url IS NULL, report_id) AS lost_readable
FROM reports LEFT JOIN report_results USING (report_id)
GROUP BY report_path
HAVING writes > 1
