WITH stock AS (
    SELECT DISTINCT ON (station_id) station_id, num_bikes_available, _extracted_at AS polled_at
    FROM loaded_status
    ORDER BY _extracted_at DESC, num_bikes_available DESC NULLS LAST
), listed AS (
    SELECT DISTINCT ON (station_id) station_id, capacity AS docks, region_id
    FROM loaded_stations
    ORDER BY _extracted_at DESC, capacity DESC NULLS LAST, region_id DESC NULLS LAST
), named AS (
    SELECT DISTINCT ON (region_id) region_id, name AS region_name
    FROM loaded_regions
    ORDER BY _extracted_at DESC, name DESC NULLS LAST
), temps AS (
    SELECT DISTINCT ON (region_id) region_id, temp, _extracted_at AS weather_at
    FROM loaded_weather
    ORDER BY _extracted_at DESC, temp DESC NULLS LAST
)
SELECT region_id, region_name, count(station_id) AS stations, count(polled_at) AS reporting_stations,
       sum(greatest(num_bikes_available, 0))::BIGINT AS bikes, sum(greatest(docks, 0))::BIGINT AS capacity,
       max(polled_at) AS status_at, temp, weather_at
FROM named
LEFT JOIN listed USING (region_id)
LEFT JOIN stock USING (station_id)
LEFT JOIN temps USING (region_id)
GROUP BY ALL
