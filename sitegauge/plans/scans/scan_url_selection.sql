-- Each accepted scan's work list.
WITH offered AS (
    SELECT scan_id, 'single' AS source, 1::BIGINT AS pos, target AS url FROM trimmed_scans
    UNION ALL
    SELECT scan_id, 'list', pos, url FROM scans JOIN url_list_entries USING (csv_input_file)
    UNION ALL
    SELECT scan_id, 'sitemap', row_number() OVER (PARTITION BY scan_id ORDER BY url), url
    FROM discover_site_urls
)
SELECT offered.*
FROM offered JOIN scan_validation USING (scan_id, source)
WHERE rejection IS NULL AND (source = 'single' OR pos <= max_urls)
