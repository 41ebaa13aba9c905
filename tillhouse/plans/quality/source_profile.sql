WITH cells AS (
    SELECT 'raw_customers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_orders', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_order_items', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_order_items)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_products', * FROM (SELECT COLUMNS(* EXCLUDE (tags))::VARCHAR FROM raw_products)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_inventory', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_inventory)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), described AS (
    SELECT DISTINCT table_name, column_name, data_type = 'VARCHAR' AS is_text FROM information_schema.columns
    WHERE table_name IN ('raw_customers', 'raw_orders', 'raw_order_items', 'raw_products', 'raw_inventory')
      AND column_name <> 'tags'
)
SELECT table_name, column_name, count(cells.table_name) AS row_count, row_count - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       CASE WHEN is_text THEN min(len(cell))::INT END AS min_length,
       CASE WHEN is_text THEN max(len(cell))::INT END AS max_length,
       CASE WHEN is_text THEN count(*) FILTER (cell <> trim(cell, ' ')) END AS padded_count
FROM described LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
