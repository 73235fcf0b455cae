SELECT * EXCLUDE (poll_id) FROM loaded_weather
