SELECT product_id, product_name,
       array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(product_name, ' ')], ' ')
           AS display_name,
       category, brand, unit_price::DOUBLE AS unit_price, is_available,
       [array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(tag, ' '), ' ')], ' ')
        FOR tag IN tags IF trim(tag, ' ') <> ''] AS tags
FROM clean_products
