SELECT product_id, warehouse_id, product_name, category, brand, unit_price::DOUBLE AS unit_price,
       stock_qty, reorder_level, is_low_stock, days_since_update
FROM clean_products LEFT JOIN clean_inventory USING (product_id)
