SELECT grain, date_trunc(grain, order_date)::DATE AS period_start, sum(total_amount)::DOUBLE AS total_revenue,
       count(*) AS order_count,
       round((1000 * total_revenue)::BIGINT // order_count * 0.001, 2)::DOUBLE AS avg_order_value
FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM kept_orders)
WHERE order_date IS NOT NULL GROUP BY grain, period_start
