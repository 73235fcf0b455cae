SELECT (floor(temp / 5) * 5)::INT AS temp_band, rain > 0 AS wet, isodow(local_time) >= 6 AS weekend,
       count(*) AS intervals, count(DISTINCT (region_id, hour)) AS region_hours, avg(abs(change)) AS movement
FROM region_changes
JOIN hourly_weather USING (region_id, hour)
GROUP BY ALL
