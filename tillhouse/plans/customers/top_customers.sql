SELECT customer_id, full_name, state, sum(total_amount)::DOUBLE AS total_revenue, count(*) AS order_count,
       rank() OVER (ORDER BY sum(total_amount) DESC NULLS LAST) AS revenue_rank
FROM kept_orders JOIN clean_customers USING (customer_id) GROUP BY customer_id, full_name, state
