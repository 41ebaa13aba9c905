SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS first_orders,
       count(*) FILTER (ship_date IN (order_date, order_date + 1)) AS shipped_promptly,
       round(100000 * shipped_promptly // first_orders * 0.001, 2)::DOUBLE AS prompt_pct
FROM (SELECT DISTINCT ON (customer_id) * FROM kept_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
      ORDER BY order_date, order_id)
GROUP BY order_month
