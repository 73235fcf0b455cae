WITH stored AS (
    SELECT station_id, _extracted_at, num_bikes_available FROM station_status
    UNION ALL SELECT station_id, _extracted_at, num_bikes_available FROM loaded_status
), days AS (
    SELECT timezone('UTC', _extracted_at)::DATE AS snapshot_date, count(*) AS row_count,
           count(DISTINCT station_id) AS stations, count(DISTINCT _extracted_at) AS snapshots,
           sum(num_bikes_available)::BIGINT AS bikes_sum
    FROM stored
    GROUP BY ALL
)
SELECT if(snapshot_date > max(snapshot_date) OVER () - 7, 'live', 'archive') AS tier, * FROM days
