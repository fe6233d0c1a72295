-- The name and path of each scan's summary.
WITH named AS (
    SELECT scan_id, output_dir, started_at,
           CASE WHEN url_target <> '' THEN target
                WHEN coalesce(max_urls, 1) > 0 THEN url END AS page,
           regexp_extract(page, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1) AS authority,
           CASE WHEN base_url <> '' THEN site_name
                WHEN authority = '' THEN 'unknown-domain'
                ELSE authority END AS chosen
    FROM trimmed_scans
    LEFT JOIN (SELECT * FROM url_list_entries WHERE pos = 1 AND csv_input_file <> '')
        USING (csv_input_file)
)
SELECT scan_id, translate(chosen, ':/', '__') AS label,
       output_dir || '/reports/' || label || strftime(started_at, '-%Y%m%d_%H%M%S.csv')
           AS summary_path
FROM named
