WITH highs AS (
    SELECT upper(trim(city, ' ')) AS city, try_cast(reading_date AS DATE) AS day, max(temp_c) AS temp_c
    FROM weather_readings
    WHERE trim(city, ' ') <> '' AND reading_date SIMILAR TO '\d{4}-\d\d-\d\d' AND day IS NOT NULL
      AND temp_c IS NOT NULL
    GROUP BY ALL
)
SELECT city, day AS reading_date, temp_c,
       coalesce((SELECT min(l.day) FROM highs l WHERE l.city = h.city AND l.day > h.day AND l.temp_c > h.temp_c)
                - day, 0)::INT AS days_until_warmer,
       temp_c > (SELECT y.temp_c FROM highs y WHERE y.city = h.city AND y.day = h.day - 1)
           AS warmer_than_yesterday
FROM highs h
