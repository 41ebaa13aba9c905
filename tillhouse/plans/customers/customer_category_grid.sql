WITH grid AS (
    SELECT customer_id, unnest((SELECT list(DISTINCT category) FROM clean_products)) AS category
    FROM clean_customers
)
SELECT customer_id, category, count(item_id) AS line_count
FROM grid LEFT JOIN category_lines USING (customer_id, category) WHERE category IS NOT NULL GROUP BY ALL
