-- Every two auditor versions, on the pages that both measured.
WITH scores AS (
    SELECT requested_url, mode, auditor_version, avg(performance_score) AS score
    FROM report_results
    WHERE requested_url <> '' AND auditor_version <> '' AND performance_score IS NOT NULL
    GROUP BY ALL
)
SELECT mode, a.auditor_version AS version_a, b.auditor_version AS version_b, count(*) AS pages,
       avg(a.score) AS score_a, avg(b.score) AS score_b, round(score_b - score_a, 9) AS score_shift
FROM scores AS a JOIN scores AS b USING (requested_url, mode)
WHERE a.auditor_version < b.auditor_version
GROUP BY 1, 2, 3
