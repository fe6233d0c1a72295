-- The base, origin and robots file of each sitemap scan.
SELECT scan_id,
       if(regexp_matches(site_name, '^https?://'), site_name, 'http://' || site_name) AS base,
       regexp_extract(base, '^https?://[^/?#]*') AS site_root,
       site_root || '/robots.txt' AS robots_url
FROM trimmed_scans
WHERE coalesce(url_target, '') = '' AND coalesce(csv_input_file, '') = '' AND site_name <> ''
