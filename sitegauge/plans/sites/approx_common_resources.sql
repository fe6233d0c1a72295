-- The resources that at least one report in a hundred loads.
SELECT resource_url, count(DISTINCT report_id) AS reports,
       (SELECT count(*) FROM readable_reports) AS total_reports
FROM network_requests
GROUP BY resource_url
HAVING 100 * count(DISTINCT report_id) >= (SELECT count(*) FROM readable_reports)
