-- Each scan's warnings and errors, counted by event and subject.
WITH cases(scan_id, event, subject, level) AS (
    SELECT scan_id, role || '_failed', url, if(role = 'robots', 'WARNING', 'ERROR')
    FROM discovery_fetch_errors
    UNION ALL
    SELECT scan_id, if(exit_code IS NULL, 'audit_timeout', 'audit_failed'), url, 'ERROR'
    FROM site_failures
    UNION ALL
    SELECT scan_id, 'unreadable_report', report_path, 'ERROR' FROM report_quarantine
    UNION ALL
    SELECT DISTINCT scan_id, 'sitemap_fallback', '', 'WARNING'
    FROM sitemap_roots WHERE origin = 'fallback'
    UNION ALL
    SELECT scan_id, 'no_version', '', 'WARNING' FROM report_results WHERE auditor_version = ''
    UNION ALL
    SELECT scan_id, outcome, '', 'WARNING' FROM run_all_scans WHERE outcome = 'no_results'
)
SELECT scan_id, event, subject, level, count(*) AS occurrences
FROM cases JOIN scan_validation USING (scan_id)
WHERE rejection IS NULL
GROUP BY ALL
UNION ALL
SELECT scan_id, rejection, '', 'ERROR', 1 FROM scan_validation WHERE rejection IS NOT NULL
