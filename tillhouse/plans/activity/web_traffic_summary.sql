SELECT count(*) AS total_requests, count(DISTINCT ip) AS unique_ips,
       count(*) FILTER (status_code = 200) AS ok_200, count(*) FILTER (status_code = 403) AS forbidden_403,
       count(*) FILTER (status_code = 404) AS not_found_404, count(*) FILTER (status_code = 500) AS error_500,
       count(*) FILTER (status_code >= 400) AS errors,
       round((100 * errors / nullif(total_requests, 0))::DECIMAL(38, 9), 1)::DOUBLE AS error_rate_pct
FROM web_requests
