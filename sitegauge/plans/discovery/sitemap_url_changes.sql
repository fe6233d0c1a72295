-- The differences between successive good fetches of a sitemap.
WITH fetches AS (
    SELECT url AS sitemap_url, response_id, fetched_at,
           lag(response_id) OVER (PARTITION BY url ORDER BY fetched_at, response_id) AS earlier_id
    FROM responses
    WHERE status < 400
    QUALIFY earlier_id IS NOT NULL
),
later AS (
    SELECT sitemap_url, response_id, fetched_at, loc
    FROM fetches JOIN response_entries USING (response_id)
),
earlier AS (
    SELECT sitemap_url, fetches.response_id, fetched_at, loc
    FROM fetches JOIN response_entries AS entry ON entry.response_id = earlier_id
)
SELECT *, 'added' AS change FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
