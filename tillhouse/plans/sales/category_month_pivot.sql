SELECT category, year(order_date)::INT AS order_year,
       (sum(line_total) FILTER (month(order_date) = 1))::DOUBLE AS jan_revenue,
       (sum(line_total) FILTER (month(order_date) = 2))::DOUBLE AS feb_revenue,
       (sum(line_total) FILTER (month(order_date) = 3))::DOUBLE AS mar_revenue,
       (sum(line_total) FILTER (month(order_date) = 4))::DOUBLE AS apr_revenue,
       (sum(line_total) FILTER (month(order_date) = 5))::DOUBLE AS may_revenue,
       (sum(line_total) FILTER (month(order_date) = 6))::DOUBLE AS jun_revenue,
       (sum(line_total) FILTER (month(order_date) = 7))::DOUBLE AS jul_revenue,
       (sum(line_total) FILTER (month(order_date) = 8))::DOUBLE AS aug_revenue,
       (sum(line_total) FILTER (month(order_date) = 9))::DOUBLE AS sep_revenue,
       (sum(line_total) FILTER (month(order_date) = 10))::DOUBLE AS oct_revenue,
       (sum(line_total) FILTER (month(order_date) = 11))::DOUBLE AS nov_revenue,
       (sum(line_total) FILTER (month(order_date) = 12))::DOUBLE AS dec_revenue
FROM category_lines WHERE NOT is_cancelled AND order_date IS NOT NULL GROUP BY ALL
