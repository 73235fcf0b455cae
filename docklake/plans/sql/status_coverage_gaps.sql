SELECT station_id, to_timestamp((slot + 1) * 600) AS gap_start, to_timestamp(lead(slot) OVER w * 600) AS gap_end,
       lead(slot) OVER w - slot - 1 AS missed_slots
FROM (SELECT DISTINCT station_id, epoch_us(_extracted_at) // 600000000 AS slot FROM station_status)
WINDOW w AS (PARTITION BY station_id ORDER BY slot)
QUALIFY missed_slots > 0
