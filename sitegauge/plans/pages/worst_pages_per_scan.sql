-- The ten lowest-scoring pages per scan, mode and category.
WITH scores AS (
    SELECT scan_id, mode, metric AS category, requested_url, round(avg(value), 9) AS score,
           count(*) AS measurements
    FROM metric_values
    WHERE requested_url <> '' AND ends_with(metric, '_score') AND value IS NOT NULL
    GROUP BY ALL
)
SELECT scan_id, mode, category,
       (row_number() OVER (PARTITION BY scan_id, mode, category ORDER BY score, requested_url))::INT
           AS place,
       requested_url, score, measurements
FROM scores
QUALIFY place <= 10
