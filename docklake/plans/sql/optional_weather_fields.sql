SELECT poll_id, region_id, wind_deg, rain_1h, visibility FROM loaded_weather
