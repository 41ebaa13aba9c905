SELECT product_id, category, product_name, sum(line_total)::DOUBLE AS total_revenue
FROM clean_items JOIN clean_products USING (product_id) WHERE line_total IS NOT NULL
GROUP BY product_id, category, product_name
QUALIFY sum(line_total) = max(sum(line_total)) OVER (PARTITION BY category)
