-- Each scan's pages against their own previous measurement.
WITH scores AS (
    SELECT scan_id, started_at, requested_url, mode, avg(performance_score) AS later
    FROM report_results JOIN scans USING (scan_id)
    WHERE requested_url <> '' AND performance_score IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, lag(later) OVER in_time AS earlier
    FROM scores
    WINDOW in_time AS (PARTITION BY requested_url, mode ORDER BY started_at, scan_id)
)
SELECT scan_id, mode, count(*) - count(earlier) AS new_pages, count(earlier) AS compared_pages,
       count(*) FILTER (round(later - earlier, 9) >= 0.1) AS better_pages,
       count(*) FILTER (round(earlier - later, 9) >= 0.1) AS worse_pages,
       avg(earlier) AS previous_score, avg(later) FILTER (earlier IS NOT NULL) AS score
FROM compared
GROUP BY ALL
