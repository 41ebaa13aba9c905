SELECT CASE grouping(c.state, l.category) WHEN 0 THEN 'detail' WHEN 1 THEN 'state subtotal'
            ELSE 'grand total' END AS grouping_level,
       CASE WHEN grouping(c.state) = 1 THEN 'ALL' ELSE c.state END AS state,
       CASE WHEN grouping(l.category) = 1 THEN 'ALL' ELSE l.category END AS category,
       sum(line_total)::DOUBLE AS total_revenue, count(*) AS line_count
FROM category_lines l LEFT JOIN clean_customers c USING (customer_id)
GROUP BY ROLLUP (c.state, l.category) HAVING count(*) > 0
