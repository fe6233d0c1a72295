-- What becomes of each selected URL in its scan's next list.
WITH dead AS (
    SELECT url FROM audit_failures GROUP BY url HAVING count(DISTINCT failure_id) >= 2
    EXCEPT
    SELECT unnest([requested_url, url]) FROM report_results
),
followed AS (
    SELECT scan_id, pos, url, if(requested_url IS NULL, url, end_url) AS target
    FROM scan_url_selection LEFT JOIN redirect_chain_ends ON url = requested_url
),
described AS (
    SELECT *,
           [regexp_replace(coalesce(nullif(lower(regexp_extract(
                address, '^[\s\pZ]*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1)), ''),
                'unknown-domain'), '^www\.', '') FOR address IN [url, target]] AS sites,
           regexp_replace(split_part(target, '#', 1), '(?i)^https?://', '') AS bare,
           regexp_extract(bare, '^[^/?]*') AS head
    FROM followed
),
judged AS (
    SELECT *, rtrim(lower(head) || substr(bare, length(head) + 1), '/') AS page,
           CASE WHEN target IS NULL THEN 'loop'
                WHEN NOT regexp_matches(target, '(?i)^https?://') OR regexp_matches(lower(target),
                    '\.(jpg|jpeg|png|gif|bmp|svg|webp|pdf|doc|docx|xls|xlsx|ppt|pptx|zip|rar|exe|'
                    || 'dmg|mp3|mp4|avi|mov|flv|wmv|mkv|ogg|ogv|webm|mpg|mpeg)$') THEN 'not_a_page'
                WHEN sites[1] <> sites[2] THEN 'off_site'
                WHEN target IN (SELECT url FROM dead) THEN 'dead' END AS flaw
    FROM described
),
grouped AS (
    SELECT *, min(pos) OVER (PARTITION BY scan_id, flaw, page) AS first_pos FROM judged
)
SELECT scan_id, pos, url, target,
       coalesce(flaw, if(pos = first_pos, 'kept', 'duplicate')) AS action,
       if(flaw IS NULL, dense_rank() OVER (PARTITION BY scan_id, flaw ORDER BY first_pos), NULL)
           AS new_pos
FROM grouped
