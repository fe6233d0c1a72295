-- Stretches of equal scores. Within one, a result's place among all results of its page and its
-- place among those with the same scores differ by a constant.
WITH islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY requested_url, mode ORDER BY fetched_at, report_id)
               AS place,
           row_number() OVER (
               PARTITION BY requested_url, mode,
                            accessibility_score, best_practices_score, seo_score
               ORDER BY fetched_at, report_id
           ) AS place_among_equals
    FROM result_details
    WHERE requested_url <> '' AND fetched_at IS NOT NULL
      AND accessibility_score + best_practices_score + seo_score IS NOT NULL
)
SELECT requested_url, mode, (row_number() OVER in_time)::INT AS version_no,
       accessibility_score, best_practices_score, seo_score,
       min(fetched_at) AS valid_from, lead(min(fetched_at)) OVER in_time AS valid_to,
       count(*) AS results
FROM islands
GROUP BY requested_url, mode, accessibility_score, best_practices_score, seo_score,
         place - place_among_equals
WINDOW in_time AS (PARTITION BY requested_url, mode ORDER BY min(place))
