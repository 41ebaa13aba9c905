SELECT order_id, order_date, ship_date, (ship_date - order_date)::INT AS delivery_days,
       order_date + 7 AS due_date, (dayofweek(order_date) + 1)::INT AS order_weekday,
       strftime(order_date, '%b %Y') AS month_label
FROM clean_orders WHERE delivery_days > 7
