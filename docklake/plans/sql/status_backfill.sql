WITH fates AS (
    SELECT _extracted_at, 'stored' AS fate FROM station_status
    UNION ALL
    SELECT fetched_at,
           if(EXISTS (FROM station_status WHERE station_id = record_id AND _extracted_at = fetched_at),
              'skipped', 'added')
    FROM accepted_records
    WHERE feed = 'status'
)
SELECT timezone('UTC', _extracted_at)::DATE AS snapshot_date,
       count(*) FILTER (fate = 'stored') AS rows_before, count(*) FILTER (fate = 'added') AS rows_added,
       count(*) FILTER (fate = 'skipped') AS rows_skipped, count(*) FILTER (fate <> 'skipped') AS rows_after
FROM fates
GROUP BY ALL
