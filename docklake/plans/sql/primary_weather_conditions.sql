SELECT poll_id, region_id, weather_main, weather_description FROM loaded_weather
