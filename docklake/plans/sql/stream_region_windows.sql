SELECT region_id, to_timestamp((epoch_us(_extracted_at) // 1200000000 - steps_back) * 1200) AS window_start,
       count(*) AS row_count, avg(num_bikes_available) AS mean_bikes,
       count(*) FILTER (num_bikes_available = 0) AS empty_rows, count(*) FILTER (is_renting = 0) AS closed_rows
FROM (SELECT *, unnest([0, 1, 2]) AS steps_back FROM station_status WHERE num_bikes_available >= 0)
JOIN station_regions USING (station_id)
GROUP BY ALL
