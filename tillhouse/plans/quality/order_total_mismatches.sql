SELECT order_id, NULL::VARCHAR AS item_id, total_amount::DOUBLE AS total_amount, count(i.item_id) AS line_count,
       sum(line_total)::DOUBLE AS lines_total, (o.total_amount - sum(line_total))::DOUBLE AS difference,
       CASE WHEN count(i.item_id) = 0 THEN 'No lines'
            WHEN o.total_amount IS DISTINCT FROM sum(line_total) THEN 'Totals differ' END AS reason
FROM clean_orders o LEFT JOIN clean_items i USING (order_id)
GROUP BY order_id, o.total_amount HAVING reason IS NOT NULL
UNION ALL
SELECT order_id, item_id, NULL, 1, line_total::DOUBLE, NULL, 'No order'
FROM clean_items ANTI JOIN clean_orders USING (order_id)
