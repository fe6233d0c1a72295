-- Each report that is one JSON object, once.
SELECT DISTINCT * EXCLUDE (report_json), try_cast(report_json AS JSON) AS document
FROM reports
WHERE CASE WHEN json_valid(report_json) THEN json_type(report_json) = 'OBJECT' END
