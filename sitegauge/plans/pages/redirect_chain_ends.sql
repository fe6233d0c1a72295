-- Redirects followed one at a time, until they end or come back to an address.
WITH RECURSIVE newest AS (
    SELECT requested_url AS page, url AS target
    FROM result_details
    WHERE requested_url <> '' AND url <> ''
    QUALIFY row_number() OVER (
        PARTITION BY requested_url ORDER BY fetched_at DESC NULLS LAST, report_id DESC
    ) = 1
),
links AS (SELECT * FROM newest WHERE page <> target),
walks AS (
    SELECT [page] AS visited, target FROM links
    UNION ALL
    SELECT list_append(visited, page), links.target
    FROM walks JOIN links ON page = walks.target
    WHERE NOT list_contains(visited, page)
),
ends AS (
    SELECT visited[1] AS page, target AS end_url, len(visited)::INT AS hops
    FROM walks
    WHERE target NOT IN (SELECT page FROM links)
)
SELECT page AS requested_url, end_url, hops, end_url IS NULL AS loops
FROM links LEFT JOIN ends USING (page)
