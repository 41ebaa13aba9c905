SELECT customer_id, email,
       nullif(array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(full_name, ' '), ' ')], ' '), '')
           || ' <' || email || '>' AS display_label,
       strpos(email, '@')::INT AS at_pos, regexp_full_match(email, '(?s).+@.+\..+') AS has_address_form
FROM clean_customers WHERE NOT contains(email, '@test.') AND NOT ends_with(email, '.test')
