-- Results with their site, audit time, file and arrival.
SELECT report_results.*, report_path, arrived_at,
       nullif(lower(regexp_extract(
           requested_url, '^[\s\pZ]*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1)), '')
           AS authority,
       coalesce(authority, 'unknown-domain') AS site,
       CASE WHEN regexp_matches(fetch_time, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-].+)$')
            THEN make_timestamp(epoch_us(try_cast(fetch_time AS TIMESTAMPTZ)))
            WHEN regexp_matches(fetch_time, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?$')
            THEN try_cast(fetch_time AS TIMESTAMP) END AS fetched_at
FROM report_results JOIN readable_reports USING (report_id)
