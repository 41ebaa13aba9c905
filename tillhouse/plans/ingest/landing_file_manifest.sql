SELECT file_path, string_split(file_path, '/')[-1] AS file_name,
       CASE WHEN file_name LIKE '%.%' THEN lower(string_split(file_name, '.')[-1]) END AS extension,
       round(strlen(file_text)::DECIMAL(19, 0) * 0.0009765625, 2)::DOUBLE AS file_size_kb,
       CASE WHEN file_path LIKE 'stores/%.xml' THEN 'store_xml'
            WHEN file_path LIKE 'weather/%.json' THEN 'weather_json'
            WHEN file_path LIKE 'orders/%.csv' THEN 'order_csv'
            WHEN file_path LIKE 'orders/%.json' THEN 'order_json' END AS loader,
       loader IS NOT NULL AND file_text <> '' AS to_load
FROM landing_files
