-- Failures per site, mode and cause.
SELECT coalesce(authority, 'unknown-domain') AS site, mode,
       if(exit_code IS NULL, 'timeout',
          coalesce(nullif(regexp_extract(stderr, '\[([A-Z_]+)\]', 1), ''), 'unknown')) AS cause,
       count(*) AS failures, count(DISTINCT url) AS urls, count(DISTINCT scan_id) AS scans,
       min(failed_at) AS first_failed_at, max(failed_at) AS last_failed_at
FROM site_failures
GROUP BY ALL
