SELECT product_id, min(order_date) AS first_sale_date, year(min(order_date))::INT AS first_year,
       sum(quantity)::BIGINT AS units, min(unit_price)::DOUBLE AS min_price,
       max(unit_price)::DOUBLE AS max_price
FROM (SELECT * FROM sold_lines WHERE product_id IS NOT NULL
      QUALIFY year(order_date) = year(min(order_date) OVER (PARTITION BY product_id)))
GROUP BY product_id
