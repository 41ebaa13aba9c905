SELECT customer_id, product_id, count(DISTINCT order_id) AS order_count
FROM sold_lines WHERE NOT is_cancelled AND customer_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL HAVING order_count >= 3
