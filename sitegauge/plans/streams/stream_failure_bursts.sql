-- Three or more failures of a site, each within five minutes of the one before.
WITH gaps AS (
    SELECT *,
           failed_at > lag(failed_at) OVER (PARTITION BY authority ORDER BY failed_at)
               + INTERVAL 5 MINUTE AS opens
    FROM site_failures
    WHERE authority IS NOT NULL
),
episodes AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY authority ORDER BY failed_at) AS episode
    FROM gaps
)
SELECT authority AS site, min(failed_at) AS first_failed_at, max(failed_at) AS last_failed_at,
       count(*) AS failures, count(*) FILTER (exit_code IS NULL) AS timeouts,
       count(DISTINCT url) AS urls
FROM episodes
GROUP BY authority, episode
HAVING count(*) >= 3
