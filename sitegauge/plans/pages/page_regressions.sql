-- Pages that score at least 0.1 below the scan before.
WITH scores AS (
    SELECT scan_id, started_at, requested_url, mode, avg(performance_score) AS score
    FROM report_results JOIN scans USING (scan_id)
    WHERE requested_url <> '' AND performance_score IS NOT NULL
    GROUP BY ALL
)
SELECT scan_id, requested_url, mode, lag(scan_id) OVER in_time AS previous_scan_id,
       lag(score) OVER in_time AS previous_score, score,
       round(previous_score - score, 9) AS score_drop
FROM scores
WINDOW in_time AS (PARTITION BY requested_url, mode ORDER BY started_at, scan_id)
QUALIFY score_drop >= 0.1
