SELECT line_id, doc ->> 'event' AS event, try_cast((doc -> 'amount')::VARCHAR AS DOUBLE) AS amount,
       doc ->> 'product_id' AS product_id, doc ->> '$.address.city' AS city, doc ->> '$.address.pin' AS pin,
       len(doc ->> '$.tags[*]')::INT AS tag_count, doc ->> '$.tags[0]' AS first_tag,
       list_contains(doc ->> '$.tags[*]', 'fragile') AS is_fragile
FROM (SELECT line_id, CASE WHEN json_valid(log_line) THEN log_line::JSON END AS doc
      FROM service_log WHERE log_name = 'event')
WHERE json_type(doc) = 'OBJECT'
