WITH kept AS (
    SELECT DISTINCT ON (region_id, _extracted_at)
           region_id, timezone('America/New_York', _extracted_at)::DATE AS local_date,
           epoch_us(_extracted_at) // 3600000000 AS hour, if(temp BETWEEN -60 AND 60, temp, NULL) AS celsius,
           if(rain_1h BETWEEN 0 AND 500, rain_1h, 0) AS rain, weather_main
    FROM weather_readings
    ORDER BY temp DESC NULLS LAST, rain_1h DESC NULLS LAST, weather_main DESC NULLS LAST
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY region_id, hour) AS in_hour,
           count(weather_main) OVER (PARTITION BY region_id, local_date, weather_main) AS frequency
    FROM kept
)
SELECT region_id, local_date, count(*) AS readings, min(celsius) AS min_temp, max(celsius) AS max_temp,
       avg(celsius) AS mean_temp, sum(rain / in_hour) AS rain_mm,
       (count(DISTINCT hour) FILTER (rain > 0))::INT AS wet_hours,
       first(weather_main ORDER BY frequency DESC, weather_main) AS main_condition
FROM counted
GROUP BY ALL
