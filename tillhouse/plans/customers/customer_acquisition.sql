SELECT strftime(signup_date, '%Y-%m') AS signup_month, count(*) AS new_customers,
       (sum(count(*)) OVER (ORDER BY signup_month))::BIGINT AS cumulative_customers
FROM clean_customers WHERE signup_date IS NOT NULL GROUP BY signup_month
