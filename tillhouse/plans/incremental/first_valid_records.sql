SELECT batch_no, (count(c.total_amount) OVER so_far)::INT AS valid_no, change_id, order_id,
       total_amount::DOUBLE AS total_amount,
       count(*) FILTER (c.total_amount IS NULL) OVER so_far AS skipped_before
FROM clean_changes c
WINDOW so_far AS (PARTITION BY batch_no ORDER BY change_id)
QUALIFY c.total_amount IS NOT NULL AND valid_no <= 3
