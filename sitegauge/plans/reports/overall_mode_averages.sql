-- The mean of each metric per mode, over everything.
SELECT mode, count(*) AS results,
       avg(COLUMNS('_score$|_paint$|^interactive|^speed_index|^total_blocking|_shift$|^timing'))
FROM report_results
GROUP BY mode
