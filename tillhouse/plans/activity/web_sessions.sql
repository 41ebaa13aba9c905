WITH marked AS (
    SELECT *, coalesce(request_time - lag(request_time) OVER w > INTERVAL 30 MINUTES, true) AS begins
    FROM web_requests WHERE request_time IS NOT NULL AND ip <> '-'
    WINDOW w AS (PARTITION BY ip ORDER BY request_time, line_id)
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY ip ORDER BY request_time, line_id) AS session_no FROM marked
)
SELECT ip, session_no,
       min(request_time) AT TIME ZONE 'UTC' AS session_start, max(request_time) AT TIME ZONE 'UTC' AS session_end,
       first(endpoint ORDER BY request_time, line_id) AS entry_endpoint,
       last(endpoint ORDER BY request_time, line_id) AS exit_endpoint,
       count(*) AS requests, count(*) FILTER (status_code >= 400) AS errors,
       count(*) FILTER (upper(method) = 'POST' AND endpoint = '/pay' AND status_code BETWEEN 200 AND 299) > 0
           AS has_payment
FROM numbered GROUP BY ip, session_no
