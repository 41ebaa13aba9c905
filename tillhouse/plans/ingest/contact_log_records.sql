WITH records AS (
    SELECT line_id, regexp_extract(log_line, '(?s)^id=(.*?) name=(.*?) email=(.*?) phone=(.*?) city=(.*)$',
                                   ['id', 'name', 'email', 'phone', 'city']) AS r
    FROM service_log
    WHERE log_name = 'contact' AND log_line LIKE 'id=% name=% email=% phone=% city=%'
)
SELECT line_id, trim(r.id, ' ') AS contact_id,
       array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(r.name, ' '), ' ')], ' ')
           AS full_name,
       split_part(full_name, ' ', 1) AS first_name,
       CASE WHEN full_name LIKE '% %' THEN full_name[strpos(full_name, ' ') + 1:] END AS last_name,
       lower(trim(r.email, ' ')) AS email,
       regexp_replace(r.phone, '\D', '', 'g') AS phone,
       trim(r.city, ' ') AS city,
       CASE WHEN len(phone) = 10 AND email LIKE '%@%.%' AND email NOT LIKE '%@%@%' THEN 'clean'
            ELSE 'needs fix' END AS status
FROM records
