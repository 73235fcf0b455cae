SELECT poll_id, region_id,
       {'temp': temp, 'feels_like': feels_like, 'humidity': humidity, 'pressure': pressure} AS main,
       {'speed': wind_speed, 'deg': wind_deg} AS wind,
       if(json_exists(body, '$.rain'), {'1h': rain_1h}, NULL) AS rain,
       visibility, {'all': clouds_pct} AS clouds,
       [
           if(json_type(item) = 'OBJECT', from_json(item, '{"main": "VARCHAR", "description": "VARCHAR"}'), NULL)
           FOR item IN json_extract(body, '$.weather[*]')
       ] AS weather,
       dt, _extracted_at
FROM loaded_weather
JOIN weather_verdicts USING (poll_id, region_id)
