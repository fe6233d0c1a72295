-- The expected auditor time of each scan's plan.
WITH timed AS (
    SELECT requested_url AS url, mode, timing_total FROM report_results WHERE timing_total > 0
)
SELECT scan_id, count(*) AS tasks, count(own) AS known_tasks,
       sum(coalesce(own, usual, 120000) / 1000 + 2) AS estimated_seconds
FROM plan_audit_tasks
LEFT JOIN (SELECT url, mode, avg(timing_total) AS own FROM timed GROUP BY ALL) USING (url, mode)
LEFT JOIN (SELECT mode, avg(timing_total) AS usual FROM timed GROUP BY ALL) USING (mode)
GROUP BY scan_id
