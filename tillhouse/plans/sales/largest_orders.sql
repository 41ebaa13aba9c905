SELECT order_id, customer_id, total_amount::DOUBLE AS total_amount,
       (dense_rank() OVER (ORDER BY total_amount DESC))::INT AS global_rank
FROM clean_orders WHERE total_amount IS NOT NULL ORDER BY global_rank, order_id LIMIT 5
