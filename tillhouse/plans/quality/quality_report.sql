WITH c AS (
    SELECT 'bronze' AS layer, * FROM raw_customers UNION ALL SELECT 'silver', * FROM latest_customers
), o AS (
    SELECT 'bronze' AS layer, * FROM raw_orders UNION ALL SELECT DISTINCT 'silver', * FROM raw_orders
), p AS (
    SELECT 'bronze' AS layer, * FROM raw_products UNION ALL SELECT DISTINCT 'silver', * FROM raw_products
), i AS (
    SELECT 'bronze' AS layer, clean_items.* FROM raw_order_items JOIN clean_items USING (item_id)
    UNION ALL SELECT 'silver', * FROM clean_items
), s AS (
    SELECT 'bronze' AS layer, stock_qty FROM raw_inventory
    UNION ALL SELECT 'silver', stock_qty FROM clean_inventory
), counts AS (
    SELECT l AS layer,
        (SELECT count(*) - count(customer_id) FROM c WHERE layer = l) AS "not_null customers.customer_id",
        (SELECT count(*) - count(email) FROM c WHERE layer = l) AS "not_null customers.email",
        (SELECT count(*) - count(concat_ws(' ', first_name, last_name)) FROM c WHERE layer = l)
            AS "not_null customers.full_name",
        (SELECT count(*) - count(order_id) FROM o WHERE layer = l) AS "not_null orders.order_id",
        (SELECT count(*) - count(customer_id) FROM o WHERE layer = l) AS "not_null orders.customer_id",
        (SELECT count(*) - count(order_date) FROM o WHERE layer = l) AS "not_null orders.order_date",
        (SELECT count(*) - count(total_amount) FROM o WHERE layer = l) AS "not_null orders.total_amount",
        (SELECT count(*) - count(item_id) FROM i WHERE layer = l) AS "not_null order_items.item_id",
        (SELECT count(*) - count(order_id) FROM i WHERE layer = l) AS "not_null order_items.order_id",
        (SELECT count(*) - count(product_id) FROM i WHERE layer = l) AS "not_null order_items.product_id",
        (SELECT count(*) - count(line_total) FROM i WHERE layer = l) AS "not_null order_items.line_total",
        (SELECT count(*) - count(DISTINCT customer_id) FROM c WHERE layer = l)
            AS "unique customers.customer_id",
        (SELECT count(*) - count(DISTINCT order_id) FROM o WHERE layer = l) AS "unique orders.order_id",
        (SELECT count(*) - count(DISTINCT product_id) FROM p WHERE layer = l) AS "unique products.product_id",
        (SELECT count(*) - count(DISTINCT item_id) FROM i WHERE layer = l) AS "unique order_items.item_id",
        (SELECT count(*) FROM o ANTI JOIN c USING (layer, customer_id) WHERE layer = l)
            AS "reference orders.customer_id",
        (SELECT count(*) FROM i ANTI JOIN o USING (layer, order_id) WHERE layer = l)
            AS "reference order_items.order_id",
        (SELECT count(*) FROM i ANTI JOIN p USING (layer, product_id) WHERE layer = l)
            AS "reference order_items.product_id",
        (SELECT count(*) FROM o WHERE layer = l AND total_amount <= 0) AS "range orders.total_amount",
        (SELECT count(*) FROM i WHERE layer = l AND quantity <= 0) AS "range order_items.quantity",
        (SELECT count(*) FROM i WHERE layer = l AND line_total < 0) AS "range order_items.line_total",
        (SELECT count(*) FROM s WHERE layer = l AND stock_qty < 0) AS "range inventory.stock_qty"
    FROM (VALUES ('bronze'), ('silver')) AS layers(l)
)
SELECT layer, split_part(label, ' ', 1) AS check_type, split_part(label, ' ', 2) AS target, violations,
       CASE WHEN violations = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM counts UNPIVOT (violations FOR label IN (COLUMNS(* EXCLUDE (layer))))
