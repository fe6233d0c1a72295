-- Each scan's tasks by status.
SELECT scan_id, count(*) AS tasks, count(*) FILTER (status = 'ok') AS ok,
       count(*) FILTER (status = 'corrupt') AS corrupt,
       count(*) FILTER (status = 'failed') AS failed,
       count(*) FILTER (status = 'missing') AS missing, (tasks - missing) / tasks AS progress
FROM audit_task_outcomes
GROUP BY scan_id
