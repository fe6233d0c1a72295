-- Each scan's two averages, then all its results.
WITH kept AS (SELECT * FROM report_results),
wanted AS (SELECT DISTINCT scan_id, unnest(['desktop', 'mobile']) AS mode FROM kept)
SELECT scan_id, 2 + row_number() OVER (PARTITION BY scan_id ORDER BY report_id)
           AS row_no,
       * EXCLUDE (scan_id, report_id)
FROM kept
UNION ALL BY NAME
SELECT scan_id, if(mode = 'desktop', 1, 2) AS row_no, mode || '-AVERAGE' AS mode,
       avg(COLUMNS('_score$|_paint$|^interactive|^speed_index|^total_blocking|_shift$|^timing'))
FROM wanted LEFT JOIN kept USING (scan_id, mode)
GROUP BY scan_id, wanted.mode
