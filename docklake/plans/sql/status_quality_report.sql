WITH dated AS (
    SELECT *, timezone('UTC', _extracted_at)::DATE AS snapshot_date, epoch_us(_extracted_at) // 1000000 AS polled
    FROM station_status
), repeats AS (
    SELECT snapshot_date, count(*) AS pairs, count(*) FILTER (forms > 1) AS conflicting_keys
    FROM (
        SELECT snapshot_date, station_id, _extracted_at, count(*) AS forms
        FROM (SELECT DISTINCT * FROM dated)
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT snapshot_date, count(*) AS row_count,
       count(*) FILTER (num_bikes_available IS NULL OR num_docks_available IS NULL) AS missing_counts,
       count(*) FILTER (
           least(num_bikes_available, num_ebikes_available, num_bikes_disabled,
                 num_docks_available, num_docks_disabled) < 0
       ) AS negative_counts,
       count(*) FILTER (num_ebikes_available > num_bikes_available) AS ebikes_over_total,
       count(*) FILTER (is_installed NOT IN (0, 1) OR is_renting NOT IN (0, 1) OR is_returning NOT IN (0, 1))
           AS bad_flags,
       count(*) FILTER ((last_reported BETWEEN polled - 30 * 86400 AND polled + 600) IS NOT TRUE) AS bad_report_time,
       count(*) - pairs AS surplus_rows, conflicting_keys
FROM dated
JOIN repeats USING (snapshot_date)
GROUP BY snapshot_date, pairs, conflicting_keys
