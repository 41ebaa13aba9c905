SELECT email, min(customer_id) AS kept_customer_id, count(*) AS accounts, count(*) > 1 AS is_duplicate,
       row_number() OVER (ORDER BY min(customer_id)) AS list_no, (list_no - 1) // 1000 + 1 AS page_no
FROM clean_customers WHERE email <> '' GROUP BY email
