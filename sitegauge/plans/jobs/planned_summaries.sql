-- Each scan's two averages, then the results that its plan asked for, in plan order.
WITH kept AS (
    SELECT report_results.*, pos
    FROM report_results
    JOIN readable_reports USING (report_id, scan_id)
    JOIN (SELECT scan_id, report_path, min(pos) AS pos FROM plan_audit_tasks GROUP BY ALL)
        USING (scan_id, report_path)
),
wanted AS (SELECT DISTINCT scan_id, unnest(['desktop', 'mobile']) AS mode FROM kept)
SELECT scan_id,
       2 + row_number() OVER (PARTITION BY scan_id ORDER BY pos, run_iteration, mode, report_id)
           AS row_no,
       * EXCLUDE (scan_id, report_id, pos)
FROM kept
UNION ALL BY NAME
SELECT scan_id, if(mode = 'desktop', 1, 2) AS row_no, mode || '-AVERAGE' AS mode,
       avg(COLUMNS('_score$|_paint$|^interactive|^speed_index|^total_blocking|_shift$|^timing'))
FROM wanted LEFT JOIN kept USING (scan_id, mode)
GROUP BY scan_id, wanted.mode
