-- Missing values, zeros and ranges per auditor version, mode and metric.
SELECT auditor_version, mode, metric, count(*) AS results,
       count(*) FILTER (value IS NULL) AS missing, count(*) FILTER (value = 0) AS zeros,
       min(value) AS min_value, max(value) AS max_value
FROM metric_values
GROUP BY ALL
