WITH reports AS (
    SELECT station_id, to_timestamp(last_reported) AS reported_at, last_reported // 3600 AS hour,
           num_bikes_available AS bikes, epoch_us(_extracted_at) // 1000000 AS polled
    FROM (FROM station_status UNION ALL BY NAME FROM loaded_status)
    WHERE bikes >= 0 AND num_docks_available >= 0 AND last_reported BETWEEN polled - 30 * 86400 AND polled + 600
    QUALIFY row_number() OVER (PARTITION BY station_id, last_reported ORDER BY _extracted_at, bikes DESC) = 1
), snapshots AS (
    SELECT station_id, _extracted_at, struct_pack(name, lat, lon, capacity, region_id) AS details
    FROM (
        SELECT * EXCLUDE (rental_uris) FROM station_information
        UNION ALL BY NAME SELECT * EXCLUDE (rental_uris) FROM loaded_stations
    )
    QUALIFY row_number() OVER (
        PARTITION BY station_id, _extracted_at ORDER BY capacity DESC, name DESC, region_id DESC, lat DESC, lon DESC
    ) = 1
), versions AS (
    SELECT station_id, _extracted_at AS valid_from, details.region_id, details.capacity,
           row_number() OVER (PARTITION BY station_id ORDER BY _extracted_at) AS number
    FROM (
        FROM snapshots
        QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY station_id ORDER BY _extracted_at)
    )
), cleaned_weather AS (
    SELECT region_id, dt, _extracted_at, if(temp BETWEEN -60 AND 60, temp, NULL) AS temp,
           if(humidity BETWEEN 0 AND 100, humidity, NULL) AS humidity,
           if(wind_speed BETWEEN 0 AND 100, wind_speed, NULL) AS wind_speed,
           if(rain_1h BETWEEN 0 AND 500, rain_1h, 0) AS rain_mm, epoch_us(_extracted_at) // 1000000 AS polled
    FROM (FROM weather_readings UNION ALL BY NAME FROM loaded_weather)
    WHERE dt BETWEEN polled - 86400 AND polled + 86400
), weather_hours AS (
    SELECT region_id, dt // 3600 AS hour, avg(temp) AS temp, avg(rain_mm) AS rain_mm
    FROM (
        FROM cleaned_weather
        QUALIFY row_number() OVER (
            PARTITION BY region_id, dt
            ORDER BY _extracted_at DESC, temp DESC, humidity DESC, wind_speed DESC, rain_mm DESC
        ) = 1
    )
    GROUP BY ALL
), facts AS (
    SELECT reports.station_id, coalesce(number, 0)::INT AS version, hour, region_id, capacity, count(*) AS reports,
           count(*) FILTER (bikes = 0) AS empty_reports, avg(bikes) AS mean_bikes
    FROM reports
    ASOF LEFT JOIN versions ON reports.station_id = versions.station_id AND reported_at >= valid_from
    GROUP BY ALL
)
SELECT station_id, version, to_timestamp(hour * 3600) AS hour_start, region_id, capacity, reports, empty_reports,
       mean_bikes, if(capacity > 0, mean_bikes / capacity, NULL) AS fill_ratio, temp, rain_mm
FROM facts
LEFT JOIN weather_hours USING (region_id, hour)
