SELECT order_day, category, count(*) AS num_products, string_agg(name, ',' ORDER BY name) AS product_names
FROM (SELECT DISTINCT order_date AS order_day, category, lower(product_name) AS name FROM category_lines)
WHERE order_day IS NOT NULL AND name <> '' GROUP BY ALL
