-- The result with the middle performance score per scan, page and mode.
SELECT scan_id, requested_url, mode, count(*) OVER page AS candidates, report_id, run_iteration,
       COLUMNS('_score$|_paint$|^interactive|^speed_index|^total_blocking|_shift$|^timing')
FROM report_results
WHERE requested_url <> '' AND performance_score IS NOT NULL
WINDOW page AS (PARTITION BY scan_id, requested_url, mode)
QUALIFY row_number() OVER (page ORDER BY performance_score, report_id) = (candidates + 1) // 2
