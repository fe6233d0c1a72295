-- The entries of every good response. Tags are counted off to find each one's depth, so this
-- statement covers well-nested and cut-off documents, but not those with a tag left open midway.
WITH tokenized AS (
    SELECT response_id,
           regexp_extract_all(body, '(?s)<!\[CDATA\[.*?\]\]>|<!--.*?-->|<[^<>]*>|&#?\w+;|.[^<&]*')
               AS tokens
    FROM responses
    WHERE status < 400
),
tags AS (
    SELECT *, regexp_extract(token, '(?s)^</?(?:[\w.-]+:)?([\w.-]+).*>$', 1) AS name,
           name <> '' AND token NOT LIKE '</%' AS opens,
           name <> '' AND (token LIKE '</%' OR token LIKE '%/>') AS closes
    FROM (
        SELECT response_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
        FROM tokenized
    )
),
nested AS (
    SELECT *, sum(opens::INT - closes::INT) OVER so_far + closes::INT AS depth,
           bool_or(name = 'sitemapindex') OVER (PARTITION BY response_id) AS is_index
    FROM tags
    WINDOW so_far AS (PARTITION BY response_id ORDER BY place)
),
placed AS (
    SELECT *, sum((opens AND depth = 2)::INT) OVER so_far AS entry,
           sum((opens AND depth = 3)::INT) OVER so_far AS child,
           CASE WHEN token LIKE '<![CDATA[%' THEN token[10:-4]
                WHEN token LIKE '<%' THEN ''
                WHEN token LIKE '&#%;' THEN chr(replace(token[3:-2], 'x', '0x')::INT)
                ELSE coalesce(MAP {
                    '&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&apos;': ''''
                }[token], token) END AS text
    FROM nested
    WINDOW so_far AS (PARTITION BY response_id ORDER BY place)
),
children AS (
    SELECT response_id, entry, child, arg_min(name, place) AS name,
           regexp_replace(string_agg(text, '' ORDER BY place),
                          '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g') AS text
    FROM placed
    WHERE depth >= 3
    GROUP BY ALL
),
closed AS (
    SELECT response_id, entry, if(is_index, 'index', 'urlset') AS kind
    FROM placed
    WHERE depth = 2 AND closes AND name = if(is_index, 'sitemap', 'url')
)
SELECT response_id, kind,
       arg_min(text, child) FILTER (name = 'loc') AS loc,
       arg_min(text, child) FILTER (name = 'lastmod') AS lastmod,
       regexp_matches(lower(loc), '\.(jpg|jpeg|png|gif|bmp|svg|webp|pdf|doc|docx|xls|xlsx|ppt|pptx|'
           || 'zip|rar|exe|dmg|mp3|mp4|avi|mov|flv|wmv|mkv|ogg|ogv|webm|mpg|mpeg)$') AS is_asset
FROM closed JOIN children USING (response_id, entry)
GROUP BY response_id, kind, entry
HAVING loc <> ''
