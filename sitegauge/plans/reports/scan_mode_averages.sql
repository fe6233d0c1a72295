-- Each scan's averages per mode.
SELECT scan_id, mode, count(*) AS results,
       avg(COLUMNS('_score$|_paint$|^interactive|^speed_index|^total_blocking|_shift$|^timing'))
FROM report_results
GROUP BY scan_id, mode
