-- The spread of each metric per scan, page and mode.
SELECT scan_id, requested_url, mode, metric, count(*) AS measurements, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value,
       round(stddev_samp(value), 9) AS stddev_value
FROM metric_values
WHERE requested_url <> '' AND value IS NOT NULL
GROUP BY ALL
