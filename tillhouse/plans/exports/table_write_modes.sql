SELECT step_no, write_mode, outcome,
       histories * (SELECT count(*) FROM raw_orders) + batches * (SELECT count(*) FROM order_batches)
           AS row_count
FROM (VALUES (1, 'error', 'written', 1, 0), (2, 'append', 'written', 1, 1), (3, 'ignore', 'skipped', 1, 1),
             (4, 'error', 'refused', 1, 1), (5, 'overwrite', 'written', 0, 1))
     AS steps(step_no, write_mode, outcome, histories, batches)
