SELECT strftime(order_date, '%Y-%m') AS order_month, state, sum(total_amount)::DOUBLE AS total_revenue,
       count(*) AS order_count
FROM kept_orders LEFT JOIN clean_customers USING (customer_id) GROUP BY ALL
