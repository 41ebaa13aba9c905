WITH priced AS (
    SELECT l.product_id, quantity, price
    FROM sold_lines l JOIN price_periods p
      ON p.product_id = l.product_id AND order_date BETWEEN start_date AND coalesce(end_date, 'infinity')
    WHERE quantity > 0 AND price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY start_date DESC, price DESC) = 1
)
SELECT product_id, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(round((1000 * sum(price::DECIMAL(20, 2) * quantity))::BIGINT // units * 0.001, 2), 0)::DOUBLE
           AS average_price
FROM (SELECT DISTINCT product_id FROM price_periods) LEFT JOIN priced USING (product_id)
GROUP BY product_id
