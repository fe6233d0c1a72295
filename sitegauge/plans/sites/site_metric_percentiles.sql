-- Exact percentiles of each site's display metrics.
SELECT site, mode, metric, count(*) AS measurements, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.95) AS p95
FROM metric_values
WHERE value IS NOT NULL AND NOT ends_with(metric, '_score') AND metric <> 'timing_total'
GROUP BY ALL
