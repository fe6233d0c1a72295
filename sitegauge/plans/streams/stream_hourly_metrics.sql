-- Results per hour of audit time.
SELECT date_trunc('hour', fetched_at) AS hour_start, mode, count(*) AS results,
       count(*) FILTER (arrived_at > fetched_at + INTERVAL 1 HOUR) AS late_results,
       avg(performance_score) AS performance_score, avg(timing_total) AS timing_total
FROM result_details
WHERE fetched_at IS NOT NULL
GROUP BY ALL
