SELECT floor(lat * 128)::INT AS cell_y, floor(lon * 128)::INT AS cell_x, hour(local_time)::INT AS local_hour,
       count(DISTINCT station_id) AS stations, count(*) AS levels, sum(bikes / own_levels) AS typical_bikes,
       avg((bikes = 0)::INT) AS empty_share
FROM (SELECT *, count(*) OVER (PARTITION BY station_id, hour(local_time)) AS own_levels FROM levels)
JOIN positions USING (station_id)
GROUP BY ALL
