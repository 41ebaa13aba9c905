SELECT category, count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units_sold,
       sum(line_total)::DOUBLE AS revenue,
       round((100 * revenue / nullif(sum(sum(line_total)) OVER (), 0))::DECIMAL(38, 9), 1)::DOUBLE AS share_pct,
       rank() OVER (ORDER BY sum(line_total) DESC NULLS LAST) AS revenue_rank
FROM clean_items JOIN clean_products USING (product_id) GROUP BY category
