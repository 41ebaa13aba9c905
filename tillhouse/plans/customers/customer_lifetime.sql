SELECT customer_id, a AS first_order_date, z AS last_order_date, total_orders, lifetime_value,
       (z - a)::INT AS tenure_days,
       round(date_diff('month', a, z)
             + CASE WHEN a = last_day(a) AND z = last_day(z) THEN 0 ELSE (day(z) - day(a)) / 31 END, 8)
           AS tenure_months,
       (DATE '2025-01-01' - a)::INT AS days_since_first, coalesce(days_since_first <= 90, false) AS is_new
FROM (SELECT customer_id, min(order_date) AS a, max(order_date) AS z, count(*) AS total_orders,
             sum(total_amount)::DOUBLE AS lifetime_value
      FROM clean_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
