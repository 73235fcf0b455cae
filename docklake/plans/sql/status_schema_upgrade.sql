WITH extras AS (
    SELECT poll_id, record_index,
           max(try_cast(value AS INT)) FILTER (field_name = 'num_cargo_bikes' AND kind LIKE '%BIGINT') AS cargo,
           max(json_extract(value, '$.*')[-list_position(list_reverse(json_keys(value)), 'level')])
               FILTER (field_name = 'battery' AND kind = 'OBJECT') AS level
    FROM bike_values
    WHERE feed = 'status'
    GROUP BY ALL
), found AS (
    SELECT row(*COLUMNS(status_records.* EXCLUDE (poll_id, record_index))) AS old_values, max(cargo) AS cargo,
           max(try_cast(level AS DOUBLE)) FILTER (json_type(level) IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS level
    FROM status_records
    JOIN extras USING (poll_id, record_index)
    GROUP BY old_values
), stored AS (
    SELECT *, row(*COLUMNS(*)) AS old_values
    FROM (SELECT * FROM station_status UNION ALL SELECT * EXCLUDE (poll_id) FROM loaded_status)
)
SELECT station_id, _extracted_at, num_bikes_available, cargo AS num_cargo_bikes, level AS battery_level
FROM stored
LEFT JOIN found ON stored.old_values IS NOT DISTINCT FROM found.old_values
