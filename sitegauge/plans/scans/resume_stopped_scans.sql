-- The tasks after the last one that each scan reached.
WITH kept AS (
    SELECT *
    FROM audit_task_outcomes JOIN plan_audit_tasks USING (scan_id, pos, url, run_iteration, mode)
    QUALIFY row_number() OVER (PARTITION BY scan_id, report_path ORDER BY pos) = 1
),
unreached AS (
    SELECT * FROM kept
    QUALIFY bool_and(status = 'missing')
        OVER (PARTITION BY scan_id ORDER BY pos DESC, run_iteration DESC, mode DESC)
)
SELECT scan_id,
       row_number() OVER (PARTITION BY scan_id ORDER BY pos, run_iteration, mode) AS queue_no,
       url, run_iteration, mode, report_path
FROM unreached
