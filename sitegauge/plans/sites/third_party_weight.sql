-- What sites load from other hosts.
SELECT lower(regexp_extract(resource_url, '//([^/?#]*)', 1)) AS host,
       count(DISTINCT site) AS sites, count(DISTINCT report_id) AS reports, count(*) AS requests,
       sum(bytes)::BIGINT AS transfer_bytes
FROM network_requests JOIN result_details USING (report_id)
WHERE site NOT IN ('unknown-domain', host)
GROUP BY host
