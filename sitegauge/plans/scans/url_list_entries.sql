-- The non-blank first cells of each list, numbered in record order.
WITH cells AS (
    SELECT csv_input_file, line_id,
           regexp_extract(line, '^"((?:[^"]|"")*)"?([^,]*)', ['inside', 'rest']) AS quoted,
           if(line LIKE '"%', replace(quoted['inside'], '""', '"') || quoted['rest'],
              split_part(line, ',', 1)) AS cell,
           regexp_replace(cell, '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g')
               AS url
    FROM url_list_lines
)
SELECT csv_input_file, row_number() OVER (PARTITION BY csv_input_file ORDER BY line_id) AS pos, url
FROM cells
WHERE url <> ''
