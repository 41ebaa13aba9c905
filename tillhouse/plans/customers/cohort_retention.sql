WITH visits AS (
    SELECT customer_id, order_date, min(order_date) OVER (PARTITION BY customer_id) AS first_order
    FROM kept_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), cells AS (
    SELECT strftime(first_order, '%Y-%m') AS cohort_month,
           date_diff('month', first_order, order_date)::INT AS month_offset,
           count(DISTINCT customer_id) AS active_customers
    FROM visits GROUP BY ALL
)
SELECT *, first(active_customers) OVER (PARTITION BY cohort_month ORDER BY month_offset) AS cohort_size,
       round((100 * active_customers / cohort_size)::DECIMAL(38, 9), 1)::DOUBLE AS retention_pct
FROM cells
