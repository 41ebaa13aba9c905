SELECT item_id, order_id, product_id, quantity, unit_price::DOUBLE AS unit_price,
       discount_pct::DOUBLE AS discount_pct, line_total::DOUBLE AS line_total,
       (rank() OVER by_total)::INT AS rank_in_order,
       (dense_rank() OVER by_total)::INT AS dense_rank_in_order,
       (sum(i.line_total) OVER by_item)::DOUBLE AS running_order_total,
       (lag(i.line_total) OVER by_item)::DOUBLE AS prev_item_total,
       (lead(i.line_total) OVER by_item)::DOUBLE AS next_item_total,
       (i.line_total - lag(i.line_total) OVER by_item)::DOUBLE AS diff_from_prev
FROM clean_items i
WINDOW by_total AS (PARTITION BY order_id ORDER BY i.line_total DESC NULLS LAST),
       by_item AS (PARTITION BY order_id ORDER BY item_id)
