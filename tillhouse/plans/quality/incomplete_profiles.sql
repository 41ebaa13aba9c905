SELECT customer_id, email, phone, city,
       CASE WHEN phone IS NULL THEN 'missing phone' WHEN email NOT LIKE '%@%' THEN 'invalid email'
            WHEN city ILIKE 'unknown%' THEN 'unknown city' END AS issue
FROM latest_customers WHERE lower(is_active) IN ('true', '1', 'yes') AND issue IS NOT NULL
