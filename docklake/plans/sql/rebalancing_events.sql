SELECT station_id, slot_start, if(change > 0, 'dropoff', 'pickup') AS kind, bikes - change AS bikes_before,
       bikes AS bikes_after,
       (
           SELECT min(later.slot_start) FROM levels later
           WHERE later.station_id = changes.station_id AND later.slot > changes.slot AND later.bikes = 0
       ) AS next_empty_at
FROM changes
WHERE abs(change) >= 10
