-- Requested and final addresses that differ.
SELECT requested_url, url,
       CASE WHEN regexp_replace(url, '^https?://', '')
                 = regexp_replace(requested_url, '^https?://', '') THEN 'scheme_only'
            WHEN lower(regexp_extract(url, '^[\s\pZ]*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1))
                 = authority THEN 'same_site'
            ELSE 'other_site' END AS kind,
       count(*) AS results, count(DISTINCT scan_id) AS scans
FROM result_details
WHERE requested_url <> '' AND url NOT IN ('', requested_url)
GROUP BY ALL
