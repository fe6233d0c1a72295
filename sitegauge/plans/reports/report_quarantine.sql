-- Each unreadable report, and why.
SELECT DISTINCT report_id, scan_id, report_path,
       CASE WHEN regexp_full_match(coalesce(report_json, ''), '[ \t\r\n]*') THEN 'empty'
            WHEN json_valid(report_json) THEN 'not_object'
            ELSE 'invalid_json' END AS reason
FROM reports ANTI JOIN readable_reports USING (report_id)
