WITH exports AS (
    SELECT DISTINCT customer_id, export_no, lower(trim(email, ' ')) AS email, phone,
           array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(city, ' '), ' ')], ' ') AS city,
           upper(trim(state, ' ')) AS state, coalesce(lower(is_active) IN ('true', '1', 'yes'), false) AS is_active
    FROM raw_customers
), changes AS (
    SELECT *, row_number() OVER w = 1 AS is_first,
           [if(email IS DISTINCT FROM lag(email) OVER w, 'email', NULL),
            if(phone IS DISTINCT FROM lag(phone) OVER w, 'phone', NULL),
            if(city IS DISTINCT FROM lag(city) OVER w, 'city', NULL),
            if(state IS DISTINCT FROM lag(state) OVER w, 'state', NULL),
            if(is_active IS DISTINCT FROM lag(is_active) OVER w, 'is_active', NULL)] AS differing
    FROM exports WINDOW w AS (PARTITION BY customer_id ORDER BY export_no)
)
SELECT customer_id, (row_number() OVER w)::INT AS version_no, email, phone, city, state, is_active,
       export_no AS from_export, lead(export_no) OVER w AS to_export, to_export IS NULL AS is_current,
       [field FOR field IN differing IF field IS NOT NULL AND NOT is_first] AS changed_fields
FROM changes WHERE is_first OR list_count(differing) > 0
WINDOW w AS (PARTITION BY customer_id ORDER BY export_no)
