SELECT product_id, upper(product_name[1]) || lower(product_name[2:]) AS sentence_name,
       array_to_string([CASE WHEN c BETWEEN 'a' AND 'z' THEN upper(c) WHEN c BETWEEN 'A' AND 'Z' THEN lower(c)
                             ELSE c END FOR c IN chars], '') AS swapped_name,
       regexp_replace(product_name, ' ', ': ') AS headed_name,
       (len(string_split(product_name, ' ')) - 1)::INT AS space_count,
       [c FOR c IN chars IF len(string_split(product_name, c)) = 2][1] AS first_unique_char,
       right('0000' || product_id, 4) AS short_code,
       array_to_string(list_reverse(string_split(product_id, '')), '') AS reversed_id,
       format('{:,.2f}', unit_price) AS price_text
FROM (SELECT *, string_split(product_name, '') AS chars FROM clean_products)
