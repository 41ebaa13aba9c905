SELECT emp_id, date_trunc('month', order_date)::DATE AS month_start, dept, emp_name, order_id, order_date,
       total_amount::DOUBLE AS total_amount, customer_id
FROM clean_orders o JOIN employees USING (emp_id) WHERE order_date IS NOT NULL AND o.total_amount IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY emp_id, month_start ORDER BY o.total_amount DESC, order_id) = 1
