-- The status of every task.
WITH files AS (
    SELECT reports.scan_id, reports.report_path,
           max(good.report_id) AS readable_id, max(reports.report_id) AS any_id
    FROM reports LEFT JOIN readable_reports AS good ON good.report_id = reports.report_id
    GROUP BY ALL
),
failed AS (SELECT DISTINCT scan_id, url, run_iteration, mode, true AS logged FROM audit_failures)
SELECT scan_id, pos, url, run_iteration, mode,
       CASE WHEN readable_id IS NOT NULL THEN 'ok'
            WHEN any_id IS NOT NULL THEN 'corrupt'
            WHEN logged THEN 'failed'
            ELSE 'missing' END AS status,
       coalesce(readable_id, any_id) AS report_id
FROM plan_audit_tasks
LEFT JOIN files USING (scan_id, report_path)
LEFT JOIN failed USING (scan_id, url, run_iteration, mode)
