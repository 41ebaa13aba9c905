SELECT ['city+category', 'city only', 'category only', 'grand total'][grouping(shipping_city, l.category) + 1]
           AS grouping_level,
       CASE WHEN grouping(shipping_city) = 1 THEN 'ALL' ELSE shipping_city END AS city,
       CASE WHEN grouping(l.category) = 1 THEN 'ALL' ELSE l.category END AS category,
       sum(line_total)::DOUBLE AS total_revenue, count(DISTINCT order_id) AS order_count
FROM category_lines l
GROUP BY CUBE (shipping_city, l.category) HAVING count(*) > 0
