-- The pages whose mean lies above each loading metric's budget.
WITH budgets (metric, budget) AS (
    VALUES ('first_contentful_paint', 1.8::DOUBLE), ('largest_contentful_paint', 2.5),
           ('interactive', 3.8), ('speed_index', 3.4), ('total_blocking_time', 200),
           ('cumulative_layout_shift', 0.1)
),
means AS (
    SELECT scan_id, mode, metric, budget, requested_url, round(avg(value), 9) AS mean
    FROM metric_values JOIN budgets USING (metric)
    WHERE requested_url <> '' AND value IS NOT NULL
    GROUP BY ALL
)
SELECT scan_id, mode, metric, budget, count(*) AS pages,
       count(*) FILTER (mean > budget) AS pages_over,
       last(requested_url ORDER BY mean, requested_url) AS worst_url, max(mean) AS worst_value
FROM means
GROUP BY ALL
