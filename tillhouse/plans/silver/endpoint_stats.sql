SELECT endpoint, count(*) AS total_hits,
       count(*) FILTER (status_code = 200) AS hits_200,
       count(*) FILTER (status_code = 404) AS hits_404,
       count(*) FILTER (status_code = 500) AS hits_500,
       count(*) FILTER (status_code NOT IN (200, 301, 302)) AS error_hits,
       round((100 * count(*) FILTER (status_code >= 400) / count(*))::DECIMAL(38, 9), 1)::DOUBLE
           AS error_rate_pct,
       round(avg(response_size)::DECIMAL(38, 9))::DOUBLE AS avg_response_bytes
FROM web_requests GROUP BY endpoint
