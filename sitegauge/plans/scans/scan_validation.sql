-- Each scan's source, filled-in options and rejection.
SELECT scan_id,
       CASE WHEN url_target <> '' THEN 'single'
            WHEN csv_input_file <> '' THEN 'list'
            WHEN site_name <> '' THEN 'sitemap'
            ELSE 'none' END AS source,
       coalesce(max_urls, 99999) AS max_urls,
       coalesce(runs_per_url, 1) AS runs_per_url,
       coalesce(disable_mobile, false) AS disable_mobile,
       CASE WHEN source = 'none' THEN 'no_source'
            WHEN source = 'list' AND records IS NULL THEN 'list_not_found'
            WHEN source <> 'single' AND max_urls < 0 THEN 'negative_cap' END AS rejection
FROM trimmed_scans
LEFT JOIN (SELECT csv_input_file, count(*) AS records FROM url_list_lines GROUP BY ALL)
    USING (csv_input_file)
