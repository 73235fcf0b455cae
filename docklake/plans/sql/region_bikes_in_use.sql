WITH active_slots AS (
    SELECT DISTINCT region_id, slot, slot_start, local_time::DATE AS local_date
    FROM levels
    JOIN station_regions USING (station_id)
), asked AS (
    SELECT * FROM active_slots JOIN station_regions USING (region_id)
)
SELECT region_id, asked.slot_start, count(*) AS stations, sum(bikes)::BIGINT AS docked_bikes,
       max(docked_bikes) OVER (PARTITION BY region_id, local_date) - docked_bikes AS bikes_out
FROM asked ASOF JOIN levels USING (station_id, slot)
WHERE asked.slot - levels.slot <= 6
GROUP BY region_id, asked.slot_start, local_date
