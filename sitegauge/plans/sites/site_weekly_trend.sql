-- Each site's weekly performance.
WITH weeks AS (
    SELECT site, mode, date_trunc('week', fetched_at)::DATE AS week_start, count(*) AS results,
           avg(performance_score) AS score
    FROM result_details
    WHERE performance_score IS NOT NULL AND fetched_at IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       round(score - lag(score) OVER (PARTITION BY site, mode ORDER BY week_start), 9)
           AS score_change,
       (SELECT sum(score * results) / sum(results) FROM weeks
        WHERE site = this.site AND mode = this.mode
          AND week_start BETWEEN this.week_start - 21 AND this.week_start) AS four_week_score
FROM weeks AS this
