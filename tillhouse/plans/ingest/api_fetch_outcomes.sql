WITH counted AS (
    SELECT *, (row_number() OVER (PARTITION BY request_id ORDER BY call_id))::INT AS attempts,
           status_code IS NULL OR status_code = 429 OR status_code >= 500 AS retried
    FROM api_responses QUALIFY attempts <= 4
)
SELECT request_id,
       CASE WHEN retried THEN 'exhausted' WHEN status_code BETWEEN 400 AND 499 THEN 'client_error'
            WHEN json_valid(body) THEN 'ok' ELSE 'bad_body' END AS outcome,
       attempts, call_id, endpoint, resource_key, status_code, error_type
FROM counted
WINDOW request AS (PARTITION BY request_id)
QUALIFY attempts = coalesce(min(attempts) FILTER (NOT retried) OVER request, max(attempts) OVER request)
