SELECT * FROM weather_readings
