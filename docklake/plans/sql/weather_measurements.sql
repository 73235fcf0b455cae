SELECT poll_id, region_id, temp, feels_like, humidity, pressure, wind_speed, clouds_pct FROM loaded_weather
