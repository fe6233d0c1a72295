-- Each site's averages per mode and day.
SELECT site, mode, coalesce(fetched_at, arrived_at)::DATE AS fetch_date, count(*) AS results,
       avg(COLUMNS('_score$|_paint$|^interactive|^speed_index|^total_blocking|_shift$|^timing'))
FROM result_details
GROUP BY 1, 2, 3
