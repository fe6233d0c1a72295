-- Sites ranked by the newest scores of their pages.
SELECT site, mode, metric AS category, count(*) AS pages, round(avg(value), 9) AS score,
       rank() OVER (PARTITION BY mode, metric ORDER BY round(avg(value), 9) DESC) AS place
FROM metric_values SEMI JOIN latest_page_results_upsert USING (report_id)
WHERE ends_with(metric, '_score') AND value IS NOT NULL
GROUP BY site, mode, metric
