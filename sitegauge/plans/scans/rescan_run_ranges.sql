-- Consecutive fresh runs for the scans of each output folder.
WITH queue AS (
    SELECT *, greatest(coalesce(runs_per_url, 1), 0) AS needed
    FROM scans
    LEFT JOIN (SELECT output_dir, max(run) AS highest FROM numbered_run_folders GROUP BY ALL)
        USING (output_dir)
)
SELECT scan_id, output_dir,
       (coalesce(highest, 0) + sum(needed) OVER so_far - needed + 1)::BIGINT AS start_run,
       (coalesce(highest, 0) + sum(needed) OVER so_far)::BIGINT AS end_run
FROM queue
WINDOW so_far AS (PARTITION BY output_dir ORDER BY started_at, scan_id)
