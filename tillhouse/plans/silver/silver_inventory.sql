SELECT *, CASE WHEN stock_qty <= 0 THEN 'OUT OF STOCK' WHEN stock_qty <= 10 THEN 'LOW'
               WHEN stock_qty > 10 THEN 'OK' END AS stock_status
FROM clean_inventory
