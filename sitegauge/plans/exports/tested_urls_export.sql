-- The URLs with at least one readable report.
SELECT scan_id, url, count(*) AS done_tasks
FROM audit_task_outcomes
WHERE status = 'ok'
GROUP BY ALL
