SELECT coalesce(c.customer_id, o.customer_id) AS customer_id, order_id, total_amount::DOUBLE AS total_amount,
       CASE WHEN order_id IS NULL THEN 'No orders' ELSE 'Orphan order' END AS reason
FROM clean_customers c FULL JOIN clean_orders o ON o.customer_id = c.customer_id
WHERE c.customer_id IS NULL OR order_id IS NULL
