SELECT line_id, f[1] AS txn_date, upper(trim(f[2], ' ')) AS txn_id, upper(trim(f[3], ' ')) AS txn_type,
       array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(f[4], ' '), ' ')], ' ')
           AS customer_name,
       CASE WHEN trim(f[5], ' ') SIMILAR TO '-?\d+(\.\d+)?' THEN f[5]::DOUBLE END AS amount,
       upper(trim(f[6], ' ')) AS status, f[1][:7] AS txn_month,
       concat_ws(' | ', txn_id, customer_name, amount, status) AS row_summary
FROM (SELECT line_id, string_split(log_line, '|') AS f FROM service_log WHERE log_name = 'txn')
WHERE status = 'SUCCESS'
