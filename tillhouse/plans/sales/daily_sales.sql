WITH days AS (
    SELECT order_date AS order_day, sum(total_amount) AS revenue, count(*) AS order_count,
           count(DISTINCT customer_id) AS unique_customers
    FROM kept_orders GROUP BY order_date
)
SELECT d.order_day, d.revenue::DOUBLE AS total_revenue, d.order_count, d.unique_customers,
       round((1000 * d.revenue)::BIGINT // d.order_count * 0.001, 2)::DOUBLE AS avg_order_value,
       sum(w.revenue)::DOUBLE AS revenue_7day_sum,
       round((1000 * sum(w.revenue))::BIGINT // count(w.revenue) * 0.001, 2)::DOUBLE AS revenue_7day_rolling_avg
FROM days d LEFT JOIN days w ON w.order_day BETWEEN d.order_day - 6 AND d.order_day
GROUP BY d.order_day, d.revenue, d.order_count, d.unique_customers
