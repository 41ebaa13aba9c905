SELECT category, floor(amount * 0.001)::BIGINT * 1000 AS revenue_tier, count(*) AS order_count,
       sum(amount)::DOUBLE AS revenue
FROM (SELECT order_id, category, sum(line_total) AS amount FROM category_lines
      WHERE status IN ('delivered', 'confirmed') GROUP BY ALL)
WHERE amount > 1000 GROUP BY ALL
