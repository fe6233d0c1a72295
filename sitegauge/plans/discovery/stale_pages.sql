-- Listed pages that were never audited or have changed since.
WITH listed AS (
    SELECT loc AS url,
           max(try_cast(regexp_extract(lastmod, '^\d{4}-\d\d-\d\d') AS DATE)) AS modified_on
    FROM current_entries SEMI JOIN sitemap_tree USING (sitemap_url)
    WHERE kind = 'urlset' AND NOT is_asset
    GROUP BY ALL
),
audited AS (
    SELECT requested_url AS url, max(fetched_at)::DATE AS audited_on FROM result_details GROUP BY 1
)
SELECT url, if(audited_on IS NULL, 'never_audited', 'changed') AS reason, modified_on, audited_on
FROM listed LEFT JOIN audited USING (url)
WHERE audited_on IS NULL OR modified_on > audited_on
