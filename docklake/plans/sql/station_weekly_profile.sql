SELECT station_id, isodow(local_time)::INT AS weekday, hour(local_time)::INT AS local_hour, count(*) AS readings,
       avg(bikes) AS mean_bikes, avg((bikes = 0)::INT) AS empty_share,
       list(bikes ORDER BY bikes)[(count(*) * 10 + 99) // 100] AS p10_bikes,
       list(bikes ORDER BY bikes)[(count(*) * 50 + 99) // 100] AS median_bikes,
       list(bikes ORDER BY bikes)[(count(*) * 90 + 99) // 100] AS p90_bikes
FROM readings
GROUP BY ALL
