-- Every result counted in its section, its site and the whole.
WITH levels AS (
    SELECT mode, COLUMNS('_score$'), unnest(['section', 'site', 'all']) AS level,
           unnest([site, site, '*']) AS site,
           unnest([
               '/' || if(authority IS NULL, '',
                         regexp_extract(requested_url, '^[^/]*//[^/?#]*/([^/?#]*)', 1)),
               '*', '*'
           ]) AS section
    FROM result_details
)
SELECT mode, level, site, section, count(*) AS results,
       count(*) FILTER (performance_score >= 0.9) AS good,
       count(*) FILTER (performance_score < 0.5) AS poor,
       avg(COLUMNS('_score$'))
FROM levels
GROUP BY 1, 2, 3, 4
