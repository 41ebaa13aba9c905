SELECT customer_id, regexp_replace(coalesce(phone, ''), '\D', '', 'g') AS phone_clean,
       CASE WHEN len(phone_clean) = 10 THEN 'valid' ELSE 'invalid (' || len(phone_clean) || ' digits)' END
           AS phone_status,
       CASE WHEN email LIKE '%@%.%' AND email NOT LIKE '%@%@%' THEN 'valid' ELSE 'invalid' END AS email_status,
       CASE WHEN phone_status = 'valid' AND email_status = 'valid' THEN 'clean' ELSE 'needs fix' END
           AS overall_status
FROM clean_customers WHERE is_active
