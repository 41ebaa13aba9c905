SELECT change_id, order_id, customer_id, order_date, status, payment_method,
       total_amount::DOUBLE AS total_amount, shipping_city, 'incremental_batch' AS _source_file
FROM clean_changes ANTI JOIN raw_orders USING (order_id)
WHERE order_id IS NOT NULL AND order_date > (SELECT coalesce(max(order_date), '-infinity') FROM raw_orders)
