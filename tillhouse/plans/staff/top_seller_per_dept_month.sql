SELECT date_trunc('month', order_date)::DATE AS month_start, emp_id, dept, emp_name,
       sum(o.total_amount)::DOUBLE AS total_amount
FROM clean_orders o JOIN employees USING (emp_id) WHERE order_date IS NOT NULL AND o.total_amount IS NOT NULL
GROUP BY month_start, emp_id, dept, emp_name
QUALIFY sum(o.total_amount) = max(sum(o.total_amount)) OVER (PARTITION BY dept, month_start)
