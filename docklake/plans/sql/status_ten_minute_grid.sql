WITH observed AS (
    SELECT station_id, epoch_us(_extracted_at) // 600000000 AS slot, arg_max(bikes, _extracted_at) AS bikes
    FROM readings
    GROUP BY ALL
), grid AS (
    SELECT station_id, unnest(generate_series(min(slot), max(slot))) AS slot FROM observed GROUP BY station_id
)
SELECT station_id, to_timestamp(grid.slot * 600) AS slot_start,
       if(grid.slot - observed.slot <= 6, bikes, NULL) AS bikes,
       (grid.slot - observed.slot)::INT AS age_slots
FROM grid ASOF JOIN observed USING (station_id, slot)
