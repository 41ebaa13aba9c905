SELECT lower(product_name) AS product_name, strftime(order_date, '%Y-%m') AS order_month, count(*) AS line_count,
       sum(quantity)::BIGINT AS units_sold
FROM category_lines WHERE NOT is_cancelled AND order_date IS NOT NULL GROUP BY 1, 2
