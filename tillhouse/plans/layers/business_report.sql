WITH sales AS (
    SELECT count(*) AS total_orders, count(*) FILTER (is_cancelled) AS cancelled_orders,
           round(10000 * cancelled_orders // nullif(total_orders, 0) * 0.01, 1)::DOUBLE AS cancel_rate_pct,
           (SELECT sum(total_amount) FROM kept_orders)::DOUBLE AS gross_revenue,
           (SELECT round((1000 * sum(total_amount))::BIGINT // count(total_amount) * 0.001, 2)
            FROM kept_orders)::DOUBLE AS avg_order_value,
           count(DISTINCT customer_id) AS unique_customers,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM clean_orders
), stock AS (
    SELECT count(*) AS total_skus, count(*) FILTER (is_low_stock) AS low_stock,
           count(*) FILTER (stock_qty = 0) AS out_of_stock,
           round(10000 * low_stock // nullif(total_skus, 0) * 0.01, 1)::DOUBLE AS low_stock_pct,
           round((100 * sum(stock_qty))::BIGINT // count(stock_qty) * 0.01, 1)::DOUBLE AS avg_stock_qty,
           round((100 * sum(days_since_update))::BIGINT // total_skus * 0.01, 1)::DOUBLE AS avg_days_since_update
    FROM clean_inventory
)
SELECT * FROM sales POSITIONAL JOIN stock
