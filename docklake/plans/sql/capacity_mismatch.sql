WITH listed AS (
    SELECT station_id, _extracted_at, max(capacity) AS capacity FROM station_information GROUP BY ALL
), checked AS (
    SELECT station_id,
           num_bikes_available::BIGINT + num_bikes_disabled + num_docks_available + num_docks_disabled - capacity
               AS difference
    FROM station_status ASOF JOIN listed USING (station_id, _extracted_at)
    WHERE least(num_bikes_available, num_bikes_disabled, num_docks_available, num_docks_disabled) >= 0
)
SELECT station_id, count(*) AS checked_rows, count(*) FILTER (difference > 0) AS over_rows,
       count(*) FILTER (difference < 0) AS under_rows, avg(difference) AS mean_difference,
       max(abs(difference)) AS max_abs_difference
FROM checked
WHERE difference IS NOT NULL
GROUP BY ALL
