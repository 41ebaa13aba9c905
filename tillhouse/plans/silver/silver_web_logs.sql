SELECT line_id, ip, request_time, upper(method) AS method, endpoint, status_code,
       response_size::DOUBLE AS response_size, coalesce(status_code >= 400, false) AS is_error,
       round(response_size::DECIMAL(19, 0) * 0.0009765625, 2)::DOUBLE AS response_kb
FROM web_requests
