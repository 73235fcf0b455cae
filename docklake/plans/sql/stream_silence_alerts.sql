WITH covered AS (
    SELECT DISTINCT station_id, epoch_us(_extracted_at) // 600000000 AS slot, _extracted_at FROM station_status
), steps AS (
    SELECT *, lead(slot) OVER (PARTITION BY station_id ORDER BY _extracted_at) AS next_slot FROM covered
)
SELECT station_id, _extracted_at AS last_seen, to_timestamp((slot + 6) * 600) AS silent_until
FROM steps
WHERE (next_slot IS NULL OR next_slot > slot + 6) AND slot + 6 <= (SELECT max(slot) - 2 FROM covered)
