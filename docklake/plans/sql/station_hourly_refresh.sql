SELECT station_id, to_timestamp(epoch_us(_extracted_at) // 3600000000 * 3600) AS hour_start, count(*) AS readings,
       min(bikes) AS min_bikes, max(bikes) AS max_bikes, avg(bikes) AS mean_bikes,
       arg_max(bikes, _extracted_at) AS last_bikes, count(*) FILTER (bikes = 0) AS empty_readings
FROM (
    SELECT station_id, _extracted_at, max(num_bikes_available) AS bikes
    FROM (SELECT * FROM station_status UNION ALL BY NAME SELECT * FROM loaded_status)
    WHERE num_bikes_available >= 0
    GROUP BY ALL
)
GROUP BY ALL
