SELECT customer_id, count(order_id) AS total_orders, coalesce(sum(total_amount), 0)::DOUBLE AS total_revenue,
       count(*) FILTER (is_cancelled) AS cancelled_orders,
       round((cancelled_orders / greatest(total_orders, 1))::DECIMAL(38, 9), 2)::DOUBLE AS cancel_rate,
       count(*) FILTER (year(order_date) = 2024) AS orders_in_2024,
       max(order_date) FILTER (year(order_date) = 2024) AS last_order_in_2024,
       total_orders > 2 AS is_frequent
FROM clean_customers LEFT JOIN clean_orders USING (customer_id) GROUP BY customer_id
