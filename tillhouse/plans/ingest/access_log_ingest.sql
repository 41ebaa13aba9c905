SELECT log_file, line_num, ip, nullif(client[3], '-') AS user_name, ltrim(client[4], '[') AS log_time,
       method, endpoint, status_code, response_size, nullif(pieces[4], '-') AS referrer,
       pieces[6] AS user_agent
FROM web_requests
