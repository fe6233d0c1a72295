-- One task per selected URL, run and mode.
WITH runs AS (
    SELECT scan_id, pos, url, output_dir, disable_mobile,
           unnest(range(start_run, end_run + 1))::INT AS run_iteration
    FROM scan_url_selection JOIN scan_run_ranges USING (scan_id) JOIN scans USING (scan_id)
),
audits AS (
    SELECT *, unnest(if(disable_mobile, ['desktop'], ['desktop', 'mobile'])) AS mode,
           translate(replace(replace(url, 'https://', ''), 'http://', ''), '/?&:', '____') AS slug
    FROM runs
)
SELECT scan_id, pos, url, run_iteration, mode,
       format('{}/run_{}/{}_{}.json', output_dir, run_iteration, slug, mode) AS report_path,
       count(*) OVER (PARTITION BY report_path) > 1 AS path_collides
FROM audits
