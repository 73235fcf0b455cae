WITH closed AS (
    SELECT station_id, _extracted_at, is_installed,
           (_extracted_at <= lag(_extracted_at) OVER w + INTERVAL 30 MINUTE) IS NOT TRUE AS opens
    FROM station_status
    WHERE is_renting = 0 OR is_installed = 0
    WINDOW w AS (PARTITION BY station_id ORDER BY _extracted_at)
)
SELECT station_id, min(_extracted_at) AS started_at, max(_extracted_at) AS last_at, count(*) AS row_count,
       bool_or(is_installed = 0) IS TRUE AS uninstalled
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY station_id ORDER BY _extracted_at) AS closure FROM closed)
GROUP BY station_id, closure
