WITH running AS (
    SELECT order_id, customer_id, row_number() OVER so_far AS order_no,
           (sum(total_amount) OVER so_far)::DOUBLE AS running_total,
           (max(total_amount) OVER so_far)::DOUBLE AS running_max, avg(total_amount) OVER so_far AS running_avg
    FROM clean_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND total_amount IS NOT NULL
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY order_date, order_id)
)
SELECT *, running_total > 10000
          AND count(*) FILTER (running_total > 10000) OVER (PARTITION BY customer_id ORDER BY order_no) = 1
              AS crossed_limit
FROM running
