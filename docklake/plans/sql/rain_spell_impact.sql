WITH wet AS (
    SELECT DISTINCT region_id, epoch_us(_extracted_at) // 3600000000 AS hour FROM weather_readings WHERE rain_1h > 0
), spells AS (
    SELECT region_id, min(hour) AS first_hour, max(hour) AS last_hour
    FROM (SELECT *, hour - row_number() OVER (PARTITION BY region_id ORDER BY hour) AS spell FROM wet)
    GROUP BY region_id, spell
)
SELECT spells.region_id, to_timestamp(first_hour * 3600) AS spell_start, (last_hour - first_hour + 1)::INT AS wet_hours,
       avg(abs(change)) FILTER (hour >= first_hour) AS movement,
       avg(abs(change)) FILTER (hour <= last_hour - 24) AS movement_day_before
FROM spells
LEFT JOIN region_changes ON region_changes.region_id = spells.region_id AND hour BETWEEN first_hour - 24 AND last_hour
GROUP BY ALL
