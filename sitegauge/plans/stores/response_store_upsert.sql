-- The current response of each URL.
SELECT url, response_id, fetched_at, status, coalesce(status < 400, false) AS usable,
       strlen(body) AS body_bytes
FROM latest_responses
