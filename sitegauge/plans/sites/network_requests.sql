-- Every web request of every readable report.
SELECT report_id, item ->> 'url' AS resource_url,
       coalesce(try_cast(item ->> 'transferSize' AS BIGINT), 0) AS bytes
FROM (
    SELECT report_id,
           unnest(json_extract(document, '$.audits.network-requests.details.items[*]')) AS item
    FROM readable_reports
)
WHERE regexp_matches(resource_url, '^https?://')
