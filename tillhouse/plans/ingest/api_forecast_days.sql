SELECT call_id, day_no::INT AS day_no, resource_key AS city, forecast_date,
       try_cast((doc -> '$.daily.temperature_2m_max[*]')[day_no]::VARCHAR AS DOUBLE) AS temp_max_c,
       try_cast((doc -> '$.daily.precipitation_sum[*]')[day_no]::VARCHAR AS DOUBLE) AS precipitation_mm
FROM json_responses, unnest(doc ->> '$.daily.time[*]') WITH ORDINALITY AS days(forecast_date, day_no)
WHERE endpoint = 'forecast'
