SELECT order_date AS order_day, count(*) AS order_count, sum(total_amount)::DOUBLE AS daily_revenue,
       avg(total_amount) AS avg_order_value, count(*) FILTER (is_cancelled) AS cancelled_count
FROM clean_orders GROUP BY order_date
