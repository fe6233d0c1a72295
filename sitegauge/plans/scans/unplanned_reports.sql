-- The reports that no task asked for.
SELECT DISTINCT report_id, scan_id, report_path,
       CASE WHEN scan_id NOT IN (SELECT scan_id FROM scans) THEN 'unknown_scan'
            WHEN scan_id NOT IN (SELECT scan_id FROM plan_audit_tasks) THEN 'no_tasks'
            ELSE 'not_in_plan' END AS reason
FROM reports ANTI JOIN plan_audit_tasks USING (scan_id, report_path)
