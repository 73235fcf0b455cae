SELECT feed, poll_id, system_id, fetched_at, record_count, id_count,
       record_count - lag(record_count) OVER (PARTITION BY feed, system_id ORDER BY fetched_at, poll_id) AS count_change
FROM bike_verdicts
WHERE reason IS NULL
