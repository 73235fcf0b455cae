SELECT station_id, min(slot_start) AS first_slot, max(slot_start) AS last_slot, count(*) AS slots, bikes
FROM (SELECT *, slot - row_number() OVER (PARTITION BY station_id, bikes ORDER BY slot) AS spell FROM levels)
WHERE bikes > 0
GROUP BY station_id, bikes, spell
HAVING slots >= 72
