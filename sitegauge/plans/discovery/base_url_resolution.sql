-- The first form of each base URL that answers with status 200.
WITH candidates AS (
    SELECT scan_id, unnest([1, 2, 3, 4]) AS attempt,
           unnest(['https://', 'http://', 'https://www.', 'http://www.'])
               || regexp_replace(site_name, '^https?://', '') AS url
    FROM trimmed_scans
    WHERE site_name <> ''
)
SELECT scan_id, arg_min(url, attempt) FILTER (status = 200) AS origin,
       min(attempt) FILTER (status = 200) AS attempt
FROM candidates LEFT JOIN latest_responses USING (url)
GROUP BY scan_id
