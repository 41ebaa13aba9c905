SELECT customer_id, full_name, count(*) AS cancelled_orders, sum(total_amount)::DOUBLE AS lost_revenue,
       max(order_date) AS last_cancelled_on
FROM clean_orders LEFT JOIN clean_customers USING (customer_id) WHERE is_cancelled GROUP BY ALL
