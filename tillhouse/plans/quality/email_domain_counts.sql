SELECT CASE WHEN email LIKE '%@%.%' AND email NOT LIKE '%@%@%'
            THEN regexp_replace(lower(split_part(email, '@', 2)), '[[:space:]]+$', '') END AS email_domain,
       count(*) AS customers
FROM latest_customers GROUP BY ALL
