WITH records AS (
    SELECT DISTINCT false AS is_change, * FROM raw_orders
    UNION ALL BY NAME
    SELECT true AS is_change, * FROM clean_changes
    WHERE order_id IS NOT NULL
      AND order_date > (SELECT coalesce(max(order_date), '-infinity') FROM raw_orders)
), merged AS (
    SELECT order_id, first(r ORDER BY is_change, change_id) AS a, last(r ORDER BY is_change, change_id) AS z
    FROM records r GROUP BY order_id
)
SELECT order_id, a.customer_id, a.order_date, lower(trim(z.status, ' ')) AS status, a.payment_method,
       z.total_amount::DOUBLE AS total_amount, a.shipping_city,
       coalesce(status = 'cancelled', false) AS is_cancelled,
       CASE WHEN total_amount >= 200 THEN 'high' WHEN total_amount >= 100 THEN 'medium' ELSE 'low' END
           AS order_value_tier,
       CASE WHEN a.is_change THEN 'inserted' WHEN z.is_change THEN 'updated' ELSE 'kept' END AS load_action
FROM merged
