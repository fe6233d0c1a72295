-- Results at least 0.15 below the mean of their page's three results before.
SELECT report_id, requested_url, mode, arrived_at, performance_score,
       avg(performance_score) OVER recent AS baseline,
       round(baseline - performance_score, 9) AS score_drop
FROM result_details
WHERE requested_url <> '' AND performance_score IS NOT NULL
WINDOW recent AS (
    PARTITION BY requested_url, mode ORDER BY arrived_at, report_id
    ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER recent = 3 AND score_drop >= 0.15
