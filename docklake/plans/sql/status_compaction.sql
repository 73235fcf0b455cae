SELECT timezone('UTC', _extracted_at)::DATE AS snapshot_date, count(*) AS row_count,
       count(DISTINCT station_id) AS stations, count(DISTINCT _extracted_at) AS snapshots,
       sum(num_bikes_available)::BIGINT AS bikes_sum, min(_extracted_at) AS first_at, max(_extracted_at) AS last_at
FROM station_status
GROUP BY ALL
