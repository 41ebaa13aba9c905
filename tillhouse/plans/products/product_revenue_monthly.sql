SELECT product_id, order_month, revenue::DOUBLE AS monthly_revenue, units_sold,
       (sum(revenue) OVER (PARTITION BY product_id ORDER BY order_month NULLS FIRST))::DOUBLE
           AS cumulative_revenue,
       dense_rank() OVER (PARTITION BY order_month ORDER BY revenue DESC NULLS LAST) AS rank_in_month
FROM (SELECT product_id, strftime(order_date, '%Y-%m') AS order_month, sum(line_total) AS revenue,
             sum(quantity)::BIGINT AS units_sold
      FROM sold_lines WHERE NOT is_cancelled GROUP BY ALL)
