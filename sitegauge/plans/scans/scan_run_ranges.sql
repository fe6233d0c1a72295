-- The runs after those that existed when each scan started.
SELECT scan_id, 1 + coalesce(max(run), 0) AS start_run,
       coalesce(max(run), 0) + greatest(coalesce(runs_per_url, 1), 0) AS end_run
FROM scans
LEFT JOIN numbered_run_folders AS folder
    ON folder.output_dir = scans.output_dir AND created_at < started_at
GROUP BY scan_id, runs_per_url
