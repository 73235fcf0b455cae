-- A station's largest non-negative bike count in a ten-minute slot; slots are numbered from the epoch.
SELECT *, to_timestamp(slot * 600) AS slot_start, timezone('America/New_York', slot_start) AS local_time
FROM (
    SELECT station_id, epoch_us(_extracted_at) // 600000000 AS slot, max(num_bikes_available) AS bikes
    FROM station_status
    WHERE num_bikes_available >= 0
    GROUP BY ALL
)
