-- A region's greatest temperature and rain per numbered UTC hour, among rows with a plausible temperature.
SELECT region_id, epoch_us(_extracted_at) // 3600000000 AS hour, max(temp) AS temp, max(coalesce(rain_1h, 0)) AS rain
FROM weather_readings
WHERE temp BETWEEN -60 AND 60
GROUP BY ALL
