WITH categories AS (
    SELECT category, count(*) AS total_orders, count(*) FILTER (is_cancelled) AS cancelled_orders,
           round((1000 * sum(line_total))::BIGINT // count(line_total) * 0.001, 2)::DOUBLE AS avg_amount,
           (SELECT round((1000 * sum(line_total))::BIGINT // count(line_total) * 0.001, 2)::DOUBLE
            FROM category_lines) AS overall
    FROM category_lines GROUP BY category
)
SELECT * EXCLUDE (overall),
       concat_ws(', ', CASE WHEN total_orders < 3 THEN 'few orders' END,
                       CASE WHEN cancelled_orders > 1 THEN 'high cancels' END,
                       CASE WHEN avg_amount < overall THEN 'low avg' END) AS flag
FROM categories WHERE flag <> ''
