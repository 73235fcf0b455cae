WITH conditions AS (
    SELECT DISTINCT ON (region_id, _extracted_at)
           region_id, _extracted_at, struct_pack(weather_at := _extracted_at, temp, rain_1h, weather_main) AS reading
    FROM weather_readings
    ORDER BY temp DESC NULLS LAST, rain_1h DESC NULLS LAST, weather_main DESC NULLS LAST
)
SELECT station_id, _extracted_at, num_bikes_available, region_id,
       unnest(if(reading.weather_at + INTERVAL 30 MINUTE >= _extracted_at, reading, NULL))
FROM (SELECT * FROM station_status LEFT JOIN station_regions USING (station_id))
ASOF LEFT JOIN conditions USING (region_id, _extracted_at)
