-- One row per result and metric, nulls included.
SELECT *
FROM result_details
UNPIVOT INCLUDE NULLS (value FOR metric IN (
    performance_score, accessibility_score, best_practices_score, seo_score,
    first_contentful_paint, largest_contentful_paint, interactive, speed_index,
    total_blocking_time, cumulative_layout_shift, timing_total
))
