SELECT order_id, order_date, status, total_amount::DOUBLE AS total_amount, order_value_tier, is_cancelled,
       full_name AS customer_name, city AS customer_city, state AS customer_state,
       (SELECT count(*) FROM clean_items i WHERE i.order_id = o.order_id) AS item_count
FROM clean_orders o LEFT JOIN clean_customers USING (customer_id)
