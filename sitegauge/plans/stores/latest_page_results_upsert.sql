-- The newest result of each page and mode.
SELECT requested_url, mode, fetched_at, report_id, scan_id, url,
       COLUMNS('_score$|_paint$|^interactive|^speed_index|^total_blocking|_shift$|^timing')
FROM result_details
WHERE requested_url <> ''
QUALIFY row_number() OVER (
    PARTITION BY requested_url, mode ORDER BY fetched_at DESC NULLS LAST, report_id DESC
) = 1
