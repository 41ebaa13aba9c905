SELECT customer_id, strftime(signup, '%Y-%m') AS signup_month, strftime(bought, '%Y-%m') AS first_order_month,
       (CASE WHEN bought >= signup THEN date_diff('month', signup, bought) - (day(bought) < day(signup))::INT
             ELSE (day(signup) < day(bought))::INT - date_diff('month', bought, signup) END)::INT
           AS elapsed_months,
       elapsed_months % 12 AS months_to_first_order
FROM (SELECT customer_id, signup_date AS signup, min(order_date) AS bought
      FROM clean_customers LEFT JOIN kept_orders USING (customer_id) GROUP BY ALL)
