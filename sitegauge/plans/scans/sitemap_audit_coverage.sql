-- Each accepted sitemap scan's funnel from discovered to fully tested pages.
WITH per_url AS (
    SELECT scan_id, url, bool_or(status = 'ok') AS some_done, bool_and(status = 'ok') AS all_done
    FROM audit_task_outcomes
    GROUP BY ALL
),
counted AS (
    SELECT scan_id,
           (SELECT count(*) FROM discover_site_urls WHERE scan_id = scan.scan_id) AS discovered,
           (SELECT count(*) FROM scan_url_selection WHERE scan_id = scan.scan_id) AS selected,
           (SELECT count(*) FROM per_url WHERE scan_id = scan.scan_id AND some_done) AS tested,
           (SELECT count(*) FROM per_url WHERE scan_id = scan.scan_id AND all_done) AS fully_tested
    FROM scan_validation AS scan
    WHERE source = 'sitemap' AND rejection IS NULL
)
SELECT *, tested / nullif(discovered, 0) AS coverage FROM counted
