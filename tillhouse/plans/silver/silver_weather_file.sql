SELECT name AS city, state, reading_date, temp_c, humidity_pct, condition
FROM (SELECT *, array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(city, ' '), ' ')], ' ')
                    AS name
      FROM weather_readings)
WHERE name <> ''
QUALIFY row_number() OVER (
    PARTITION BY name ORDER BY _api_fetched_at DESC NULLS LAST, file_path DESC, reading_no DESC) = 1
