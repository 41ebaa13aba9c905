-- The cleaned source tables in DuckDB's SQL, on which the expected result of each job is stated.
-- DuckDB divides decimals as doubles. So the queries divide money as whole numbers, one digit past the
-- cents, and cast a rate back to a decimal, before they round either.
WITH latest_customers AS (
    SELECT * FROM raw_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY export_no DESC) = 1
), clean_customers AS (
    SELECT customer_id,
           trim(first_name, ' ') AS first_name,
           trim(last_name, ' ') AS last_name,
           concat_ws(' ', trim(first_name, ' '), trim(last_name, ' ')) AS full_name,
           lower(trim(email, ' ')) AS email,
           string_split(lower(trim(email, ' ')), '@')[2] AS email_domain,
           phone,
           array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(city, ' '), ' ')], ' ')
               AS city,
           upper(trim(state, ' ')) AS state,
           country,
           CASE WHEN signup_date SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_cast(signup_date AS DATE) END
               AS signup_date,
           coalesce(lower(is_active) IN ('true', '1', 'yes'), false) AS is_active
    FROM latest_customers
), clean_orders AS (
    SELECT DISTINCT * REPLACE (lower(trim(status, ' ')) AS status),
           coalesce(lower(trim(status, ' ')) = 'cancelled', false) AS is_cancelled,
           CASE WHEN total_amount >= 200 THEN 'high' WHEN total_amount >= 100 THEN 'medium' ELSE 'low' END
               AS order_value_tier
    FROM raw_orders
), kept_orders AS (
    SELECT * FROM clean_orders WHERE NOT is_cancelled
), clean_changes AS (
    SELECT DISTINCT * FROM order_batches
), clean_items AS (
    SELECT DISTINCT * REPLACE (coalesce(discount_pct, 0) AS discount_pct),
           round(quantity::DECIMAL(19, 0) * unit_price * (100 - coalesce(discount_pct, 0)) * 0.01, 2)
               AS line_total
    FROM raw_order_items
), clean_products AS (
    SELECT DISTINCT product_id, trim(product_name, ' ') AS product_name,
           upper(trim(category, ' ')) AS category, trim(brand, ' ') AS brand, unit_price,
           coalesce(lower(is_available) IN ('true', '1'), false) AS is_available, tags
    FROM raw_products
), clean_inventory AS (
    SELECT *, coalesce(stock_qty <= reorder_level, false) AS is_low_stock,
           (DATE '2025-01-01' - last_updated)::INT AS days_since_update
    FROM raw_inventory
    QUALIFY row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY last_updated DESC) = 1
), sold_lines AS (
    SELECT * FROM clean_items JOIN clean_orders USING (order_id)
), category_lines AS (
    SELECT sold_lines.*, category, product_name FROM sold_lines JOIN clean_products USING (product_id)
), buyers AS (
    SELECT customer_id, (DATE '2025-01-01' - max(order_date))::INT AS recency_days, count(*) AS frequency,
           sum(total_amount) AS monetary
    FROM kept_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
), scored_buyers AS (
    SELECT *, (5 - ntile(4) OVER (ORDER BY recency_days NULLS FIRST, customer_id))::INT AS r_score,
           (ntile(4) OVER (ORDER BY frequency, customer_id))::INT AS f_score,
           (ntile(4) OVER (ORDER BY monetary NULLS FIRST, customer_id))::INT AS m_score
    FROM buyers
), web_pieces AS (
    SELECT line_id, log_file, string_split(log_line, '"') AS pieces,
           row_number() OVER (PARTITION BY log_file ORDER BY line_id) AS line_num,
           regexp_extract_all(pieces[1], '[^[:space:]]+') AS client,
           regexp_extract_all(pieces[2], '[^[:space:]]+') AS request,
           regexp_extract_all(pieces[3], '[^[:space:]]+') AS response
    FROM access_log
), web_requests AS (
    SELECT *, client[1] AS ip, request[1] AS method, request[2] AS endpoint,
           CASE WHEN response[1] SIMILAR TO '\d{1,9}' THEN response[1]::INT END AS status_code,
           CASE WHEN response[2] SIMILAR TO '\d{1,9}' THEN response[2]::INT END AS response_size,
           CASE WHEN client[4] SIMILAR TO '\[\d\d/[A-Z][a-z][a-z]/\d{4}:\d\d:\d\d:\d\d'
                 AND client[5] SIMILAR TO '[+-]((0\d|1[0-7])[0-5]\d|1800)\]'
                THEN try_strptime(client[4], '[%d/%b/%Y:%H:%M:%S')
                     - to_minutes((client[5][1] || '1')::INT * (client[5][2:3]::INT * 60 + client[5][4:5]::INT))
           END AS request_time
    FROM web_pieces WHERE len(pieces) >= 5
), app_entries AS (
    SELECT line_id, t[1] AS log_date, CASE WHEN level_no = 3 THEN t[2] END AS log_time,
           t[level_no] AS log_level, t[level_no + 1:] AS words
    FROM (SELECT line_id, regexp_extract_all(log_line, '[^[:space:]]+') AS t,
                 CASE WHEN t[2] SIMILAR TO '\d\d:\d\d:\d\d' THEN 3 ELSE 2 END AS level_no
          FROM service_log WHERE log_name = 'app')
    WHERE t[1] SIMILAR TO '\d{4}-\d\d-\d\d' AND len(t) >= level_no
), weather_readings AS (
    SELECT file_path, reading_no::INT AS reading_no, e ->> 'city' AS city, e ->> 'state' AS state,
           e ->> 'date' AS reading_date, try_cast((e -> 'temp_c')::VARCHAR AS DOUBLE) AS temp_c,
           try_cast((e -> 'humidity_pct')::VARCHAR AS DOUBLE) AS humidity_pct, e ->> 'condition' AS condition,
           doc ->> 'source' AS _api_source, doc ->> 'fetched_at' AS _api_fetched_at
    FROM (SELECT file_path, CASE WHEN json_valid(file_text) THEN file_text::JSON END AS doc
          FROM landing_files WHERE file_path LIKE 'weather/%.json'),
         unnest(doc -> '$.data[*]') WITH ORDINALITY AS readings(e, reading_no)
), json_responses AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc, json_type(doc) AS kind
    FROM api_responses WHERE status_code = 200
)
