-- What the summary files hold.
WITH counted AS (
    SELECT *, [url, requested_url, auditor_version, fetch_time, mode] AS texts,
           11 - list_count(list_value(
               *COLUMNS('_score$|_paint$|^interactive|^speed_index|^total_blocking|_shift$|^timing')
           )) AS null_metrics,
           row_no <= 2 AND (scan_id, mode) NOT IN (
               SELECT (scan_id, mode || '-AVERAGE') FROM report_results
           ) AS all_dashes
    FROM summarize_reports
)
SELECT scan_id, row_no, summary_path, mode, coalesce(url, '---') AS url,
       coalesce(run_iteration::VARCHAR, '---') AS run_iteration,
       performance_score, total_blocking_time,
       CASE WHEN all_dashes THEN 16 WHEN row_no <= 2 THEN 5
            ELSE len([text FOR text IN texts IF text = '---']) END::INT AS dash_cells,
       if(all_dashes, 0, null_metrics + len([text FOR text IN texts IF text = '']))::INT
           AS empty_cells
FROM counted JOIN scan_labels USING (scan_id)
WHERE summary_path IS NOT NULL
