-- The rows that loading weather_polls appends, with their poll.
SELECT poll_id, region_id, field['main.temp']::DOUBLE AS temp, field['main.feels_like']::DOUBLE AS feels_like,
       field['main.humidity']::INT AS humidity, field['main.pressure']::INT AS pressure,
       field['wind.speed']::DOUBLE AS wind_speed, field['wind.deg']::INT AS wind_deg,
       field['rain.1h']::DOUBLE AS rain_1h, field['visibility']::INT AS visibility,
       field['clouds.all']::INT AS clouds_pct, field['weather[0].main'] AS weather_main,
       field['weather[0].description'] AS weather_description, field['dt']::BIGINT AS dt, fetched_at AS _extracted_at
FROM weather_polls
JOIN weather_verdicts USING (poll_id, region_id, fetched_at)
WHERE reason IS NULL
