-- Display metrics that differ from the raw number by more than one displayed step.
WITH readings AS (
    SELECT report_id, metric, value AS parsed,
           json_extract(document, '$.audits.' || replace(metric, '_', '-')) AS audit,
           CASE metric WHEN 'total_blocking_time' THEN 10
                       WHEN 'cumulative_layout_shift' THEN 0.001
                       ELSE 0.1 END AS step
    FROM metric_values JOIN readable_reports USING (report_id)
    WHERE NOT ends_with(metric, '_score') AND metric <> 'timing_total'
)
SELECT report_id, metric, coalesce(audit ->> 'displayValue', '') AS display_value, parsed,
       try_cast(audit ->> 'numericValue' AS DOUBLE) / if(step = 0.1, 1000, 1) AS expected
FROM readings
WHERE json_type(audit, '$.numericValue') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
  AND (parsed IS NULL OR round(abs(parsed - expected), 9) > step)
