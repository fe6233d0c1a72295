-- Each report once, with the size and hash of its text.
SELECT DISTINCT report_id, scan_id, report_path, run_iteration, mode,
       strlen(report_json) AS json_bytes, sha256(report_json) AS json_sha256
FROM reports
