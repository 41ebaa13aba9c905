SELECT CASE WHEN json_type(e, '$.order_id') LIKE '%INT' THEN try_cast(e ->> 'order_id' AS BIGINT) END
           AS order_id,
       CASE WHEN json_type(e, '$.customer_id') LIKE '%INT' THEN try_cast(e ->> 'customer_id' AS BIGINT) END
           AS customer_id,
       e ->> 'product' AS product,
       CASE WHEN json_type(e, '$.amount') LIKE '%INT' THEN try_cast(e ->> 'amount' AS BIGINT) END AS amount,
       e ->> 'status' AS status, e ->> 'order_date' AS order_date
FROM (SELECT unnest(CASE WHEN json_valid(file_text) THEN file_text::JSON -> '$[*]' END) AS e
      FROM landing_files WHERE file_path LIKE 'orders/%.json')
WHERE status = 'completed'
