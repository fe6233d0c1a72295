-- Results more than five median absolute deviations above their scan's median.
WITH usual AS (
    SELECT scan_id, mode, median(largest_contentful_paint) AS median_lcp,
           mad(largest_contentful_paint) AS deviation
    FROM report_results
    GROUP BY ALL
    HAVING count(largest_contentful_paint) >= 5 AND round(deviation, 9) > 0
)
SELECT report_id, scan_id, mode, requested_url, largest_contentful_paint, median_lcp, deviation,
       round((largest_contentful_paint - median_lcp) / deviation, 6) AS excess
FROM report_results JOIN usual USING (scan_id, mode)
WHERE excess > 5
