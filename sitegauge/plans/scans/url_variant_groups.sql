-- Pages that stand more than once in a scan's work list.
WITH keyed AS (
    SELECT *, regexp_replace(split_part(url, '#', 1), '(?i)^https?://', '') AS bare,
           regexp_extract(bare, '^[^/?]*') AS head,
           rtrim(lower(head) || substr(bare, length(head) + 1), '/') AS page_key
    FROM scan_url_selection
)
SELECT scan_id, page_key, count(*) AS listed, count(DISTINCT url) AS spellings,
       arg_min(url, pos) AS first_url
FROM keyed
GROUP BY ALL
HAVING count(*) > 1
