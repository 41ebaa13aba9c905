SELECT regexp_replace(regexp_replace(log_line, '^[[:space:]]+|[[:space:]]+$', '', 'g'), '[\r\n]', ' ', 'g')
           AS error_line
FROM service_log WHERE log_name = 'app' AND log_line LIKE '%ERROR%'
