WITH queue AS (
    SELECT order_date, order_id, sum(quantity) AS units,
           sum(sum(quantity)) OVER (PARTITION BY order_date ORDER BY order_id) <= 1000 AS fits
    FROM sold_lines WHERE NOT is_cancelled AND order_date IS NOT NULL AND quantity > 0
    GROUP BY order_date, order_id
)
SELECT order_date AS order_day, max(order_id) FILTER (fits) AS last_order_id, count(*) FILTER (fits) AS packed_orders,
       coalesce(sum(units) FILTER (fits), 0)::BIGINT AS packed_units, count(*) FILTER (NOT fits) AS waiting_orders
FROM queue GROUP BY order_date
