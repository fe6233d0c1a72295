-- Unsuccessful tasks of pages that get through at least half the time.
WITH tried AS (
    SELECT DISTINCT scan_id, url, run_iteration, mode, report_path, status
    FROM audit_task_outcomes JOIN plan_audit_tasks USING (scan_id, pos, url, run_iteration, mode)
    WHERE status <> 'missing'
)
SELECT *, count(*) OVER page AS attempts, avg((status = 'ok')::INT) OVER page AS success_rate
FROM tried
WINDOW page AS (PARTITION BY url, mode)
QUALIFY status <> 'ok' AND success_rate >= 0.5
