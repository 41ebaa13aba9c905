SELECT * EXCLUDE (ship_date, emp_id) REPLACE (total_amount::DOUBLE AS total_amount),
       CASE payment_method WHEN 'credit_card' THEN 'Credit Card' WHEN 'debit_card' THEN 'Debit Card'
            WHEN 'paypal' THEN 'PayPal' WHEN 'bank_transfer' THEN 'Bank Transfer' WHEN 'cash' THEN 'Cash'
            ELSE payment_method END AS payment_method_clean
FROM clean_orders
