SELECT product_id, product_name, category, unit_price::DOUBLE AS unit_price
FROM clean_products p WHERE NOT EXISTS (SELECT 1 FROM raw_order_items i WHERE i.product_id = p.product_id)
