WITH gaps AS (
    SELECT *, lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) - order_date AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM raw_orders)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT customer_id, count(*) AS order_days, max(gap)::INT AS longest_gap_days,
       first(order_date ORDER BY gap DESC, order_date) FILTER (gap IS NOT NULL) AS gap_start,
       avg(gap) AS avg_gap_days, (DATE '2025-01-01' - max(order_date))::INT AS days_inactive
FROM gaps GROUP BY customer_id
