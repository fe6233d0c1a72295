-- Each site's requests and bytes per resource type.
WITH items AS (
    SELECT report_id,
           unnest(json_extract(document, '$.audits.network-requests.details.items[*]')) AS item
    FROM readable_reports
),
per_type AS (
    SELECT site, mode, coalesce(nullif(item ->> 'resourceType', ''), 'Other') AS resource_type,
           count(*) AS requests,
           coalesce(sum(try_cast(item ->> 'transferSize' AS BIGINT)), 0)::BIGINT AS transfer_bytes
    FROM items JOIN result_details USING (report_id)
    WHERE json_type(item) = 'OBJECT'
    GROUP BY ALL
)
SELECT *, transfer_bytes / nullif(sum(transfer_bytes) OVER (PARTITION BY site, mode), 0) AS share
FROM per_type
