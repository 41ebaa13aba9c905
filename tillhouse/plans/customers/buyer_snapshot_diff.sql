SELECT customer_id, CASE WHEN year(min(order_date)) = 2024 THEN 'new'
                         WHEN year(max(order_date)) = 2023 THEN 'deleted' ELSE 'retained' END AS change_type
FROM raw_orders WHERE customer_id IS NOT NULL AND year(order_date) IN (2023, 2024) GROUP BY customer_id
