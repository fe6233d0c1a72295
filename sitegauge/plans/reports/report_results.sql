-- One typed row per readable report.
SELECT report_id, scan_id, mode,
       coalesce(document ->> 'finalDisplayedUrl', '') AS url,
       coalesce(document ->> 'requestedUrl', '') AS requested_url,
       coalesce(document ->> 'auditorVersion', '') AS auditor_version,
       coalesce(document ->> 'fetchTime', '') AS fetch_time,
       numbers[1] AS performance_score, numbers[2] AS accessibility_score,
       numbers[3] AS best_practices_score, numbers[4] AS seo_score,
       shown[1] AS first_contentful_paint, shown[2] AS largest_contentful_paint,
       shown[3] AS interactive, shown[4] AS speed_index,
       shown[5] AS total_blocking_time, shown[6] AS cumulative_layout_shift,
       CASE WHEN json_exists(document, '$.timing.total') THEN numbers[5] ELSE 0 END AS timing_total,
       run_iteration
FROM (
    SELECT *,
           [CASE WHEN regexp_full_match(text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                 THEN text::DOUBLE END
            FOR text IN json_extract_string(document, [
                '$.categories.performance.score', '$.categories.accessibility.score',
                '$.categories.best-practices.score', '$.categories.seo.score', '$.timing.total'
            ])] AS numbers,
           [try_cast(regexp_replace(text, '[^0-9.]', '', 'g') AS DOUBLE)
            FOR text IN json_extract_string(document, [
                '$.audits.first-contentful-paint.displayValue',
                '$.audits.largest-contentful-paint.displayValue',
                '$.audits.interactive.displayValue',
                '$.audits.speed-index.displayValue',
                '$.audits.total-blocking-time.displayValue',
                '$.audits.cumulative-layout-shift.displayValue'
            ])] AS shown
    FROM readable_reports
)
