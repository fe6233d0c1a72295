-- The ledger: what happened to each scan.
WITH counted AS (
    SELECT *,
           (SELECT count(*) FROM scan_url_selection WHERE scan_id = scan.scan_id) AS urls,
           (SELECT count(*) FROM plan_audit_tasks WHERE scan_id = scan.scan_id) AS tasks,
           (SELECT count(*) FROM planned_summaries WHERE scan_id = scan.scan_id AND row_no > 2)
               AS results
    FROM scan_validation AS scan
)
SELECT scan_id, source, coalesce(rejection, if(results = 0, 'no_results', 'written')) AS outcome,
       urls, tasks, results, if(outcome = 'written', summary_path, NULL) AS summary_path
FROM counted JOIN scan_labels USING (scan_id)
