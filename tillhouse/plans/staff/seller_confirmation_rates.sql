SELECT emp_id, emp_name, dept, coalesce(hire_date >= DATE '2022-01-01', false) AS is_recent_hire,
       count(order_id) AS orders, count(*) FILTER (o.status IN ('delivered', 'confirmed')) AS firm_orders,
       round(1000 * firm_orders // greatest(count(order_id), 1) * 0.001, 2)::DOUBLE AS confirmation_rate
FROM employees e LEFT JOIN clean_orders o USING (emp_id) WHERE e.status = 'active'
GROUP BY emp_id, emp_name, dept, hire_date
