-- Desktop and mobile means side by side.
SELECT scan_id, requested_url,
       avg(performance_score) FILTER (mode = 'desktop') AS desktop_score,
       avg(performance_score) FILTER (mode = 'mobile') AS mobile_score,
       round(desktop_score - mobile_score, 9) AS score_gap,
       avg(largest_contentful_paint) FILTER (mode = 'desktop') AS desktop_lcp,
       avg(largest_contentful_paint) FILTER (mode = 'mobile') AS mobile_lcp,
       round(mobile_lcp - desktop_lcp, 9) AS lcp_gap
FROM report_results
WHERE requested_url <> '' AND mode IN ('desktop', 'mobile')
GROUP BY scan_id, requested_url
