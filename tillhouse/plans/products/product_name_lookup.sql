SELECT lower(product_name) AS name_key, max(product_id) AS product_id,
       array_pop_back(list(product_id ORDER BY product_id)) AS hidden_ids
FROM clean_products WHERE product_name <> '' GROUP BY name_key
