SELECT ['status+payment', 'status only', 'payment only'][grouping(o.status, o.payment_method) + 1]
           AS grouping_level,
       CASE WHEN grouping(o.status) = 1 THEN 'ALL' ELSE o.status END AS status,
       CASE WHEN grouping(o.payment_method) = 1 THEN 'ALL' ELSE o.payment_method END AS payment_method,
       count(*) AS order_count, sum(total_amount)::DOUBLE AS total_revenue
FROM clean_orders o
GROUP BY GROUPING SETS ((o.status, o.payment_method), (o.status), (o.payment_method))
