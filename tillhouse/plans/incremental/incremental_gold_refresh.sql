WITH records AS (
    SELECT DISTINCT false AS is_change, * FROM raw_orders
    UNION ALL BY NAME
    SELECT true AS is_change, * FROM clean_changes WHERE order_id IS NOT NULL
), merged AS (
    SELECT first(r ORDER BY is_change, batch_no, change_id) AS a, last(r ORDER BY is_change, batch_no, change_id) AS z
    FROM records r GROUP BY order_id
), days AS (
    SELECT a.order_date AS order_day, sum(z.total_amount) FILTER (counts) AS revenue,
           count(*) FILTER (counts) AS order_count, count(DISTINCT a.customer_id) FILTER (counts) AS unique_customers,
           max(z.batch_no) AS last_batch_no
    FROM (SELECT *, lower(trim(z.status, ' ')) IS DISTINCT FROM 'cancelled' AS counts FROM merged)
    GROUP BY order_day HAVING order_count > 0
)
SELECT d.order_day, d.revenue::DOUBLE AS total_revenue, d.order_count, d.unique_customers,
       round((1000 * d.revenue)::BIGINT // d.order_count * 0.001, 2)::DOUBLE AS avg_order_value,
       sum(w.revenue)::DOUBLE AS revenue_7day_sum,
       round((1000 * sum(w.revenue))::BIGINT // count(w.revenue) * 0.001, 2)::DOUBLE AS revenue_7day_rolling_avg,
       d.last_batch_no
FROM days d LEFT JOIN days w ON w.order_day BETWEEN d.order_day - 6 AND d.order_day
GROUP BY d.order_day, d.revenue, d.order_count, d.unique_customers, d.last_batch_no
