-- Every audit with the totals of its items. This statement does not cover repeated keys.
WITH members AS (
    SELECT report_id, unnest(json_keys(document, '$.audits')) AS audit_id,
           unnest(json_extract(document, '$.audits.*')) AS audit
    FROM readable_reports
),
listed AS (
    SELECT report_id, audit_id, unnest(json_extract(audit, '$.details.items[*]')) AS item
    FROM members
),
totals AS (
    SELECT report_id, audit_id, count(*) AS items,
           count(DISTINCT item ->> 'url') FILTER (json_type(item, '$.url') = 'VARCHAR') AS urls,
           sum(try_cast(item ->> 'transferSize' AS DOUBLE))
               FILTER (json_type(item, '$.transferSize') <> 'VARCHAR') AS transfer_bytes
    FROM listed
    WHERE json_type(item) = 'OBJECT'
    GROUP BY ALL
),
typed AS (
    SELECT report_id, audit_id,
           [if(json_type(value) <> 'VARCHAR', try_cast(value ->> '$' AS DOUBLE), NULL)
            FOR value IN json_extract(audit, ['$.score', '$.numericValue'])] AS numbers,
           [if(json_type(value) = 'VARCHAR', value ->> '$', NULL) FOR value IN json_extract(
                audit, ['$.numericUnit', '$.displayValue', '$.errorMessage'])] AS texts
    FROM members
    WHERE json_type(audit) = 'OBJECT'
)
SELECT report_id, audit_id, scan_id, mode, requested_url,
       numbers[1] AS score, numbers[2] AS numeric_value,
       texts[1] AS numeric_unit, texts[2] AS display_value, texts[3] AS error_message,
       coalesce(items, 0) AS items, coalesce(urls, 0) AS item_urls, transfer_bytes
FROM typed JOIN report_results USING (report_id) LEFT JOIN totals USING (report_id, audit_id)
