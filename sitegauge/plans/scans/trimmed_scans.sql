-- Scans with their site and target trimmed of Unicode white space.
SELECT *,
       regexp_replace(base_url, '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g')
           AS site_name,
       regexp_replace(url_target, '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g')
           AS target
FROM scans
