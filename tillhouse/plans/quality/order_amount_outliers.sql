SELECT order_id, total_amount::DOUBLE AS total_amount, avg(o.total_amount) OVER () AS mean_amount,
       stddev_samp(o.total_amount) OVER () AS std_amount, mean_amount + 3 * std_amount AS threshold
FROM kept_orders o QUALIFY o.total_amount > threshold
