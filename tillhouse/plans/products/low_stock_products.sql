SELECT product_id, warehouse_id, product_name, stock_qty, reorder_level, days_since_update
FROM clean_inventory JOIN clean_products USING (product_id) WHERE stock_qty <= reorder_level
