SELECT array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(resource_key, ' '), ' ')], ' ')
           AS city,
       try_cast((doc -> 'latitude')::VARCHAR AS DOUBLE) AS lat,
       try_cast((doc -> 'longitude')::VARCHAR AS DOUBLE) AS lon,
       try_cast((doc -> '$.current.temperature_2m')::VARCHAR AS DOUBLE) AS temp_c,
       try_cast((doc -> '$.current.relative_humidity_2m')::VARCHAR AS DOUBLE) AS humidity_pct,
       try_cast((doc -> '$.current.wind_speed_10m')::VARCHAR AS DOUBLE) AS wind_kmh,
       CASE WHEN json_type(doc, '$.current.weathercode') LIKE '%INT'
            THEN try_cast(doc ->> '$.current.weathercode' AS INT) END AS weather_code,
       doc ->> '$.current.time' AS recorded_at
FROM json_responses
WHERE endpoint = 'weather' AND json_type(doc, '$.current') = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY city ORDER BY logged_at DESC, call_id DESC) = 1
