SELECT order_id, customer_id, total_amount::DOUBLE AS total_amount, status, order_date
FROM clean_orders
WHERE total_amount BETWEEN 500 AND 5000 AND status IN ('delivered', 'confirmed') AND year(order_date) = 2024
