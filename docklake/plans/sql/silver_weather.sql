WITH cleaned AS (
    SELECT region_id, dt, _extracted_at, if(temp BETWEEN -60 AND 60, temp, NULL) AS temp,
           if(humidity BETWEEN 0 AND 100, humidity, NULL) AS humidity,
           if(wind_speed BETWEEN 0 AND 100, wind_speed, NULL) AS wind_speed,
           if(rain_1h BETWEEN 0 AND 500, rain_1h, 0) AS rain_mm, weather_main,
           epoch_us(_extracted_at) // 1000000 AS polled
    FROM weather_readings
    WHERE dt BETWEEN polled - 86400 AND polled + 86400
)
SELECT region_id, to_timestamp(dt) AS observed_at, temp, humidity, wind_speed, rain_mm, weather_main,
       _extracted_at AS last_seen, count(DISTINCT _extracted_at) OVER observation AS times_seen
FROM cleaned
WINDOW observation AS (PARTITION BY region_id, dt)
QUALIFY row_number() OVER (
    observation ORDER BY _extracted_at DESC, temp DESC NULLS LAST, humidity DESC NULLS LAST, wind_speed DESC NULLS LAST,
    rain_mm DESC, weather_main DESC NULLS LAST
) = 1
