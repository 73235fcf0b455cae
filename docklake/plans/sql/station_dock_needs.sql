WITH drifts AS (
    SELECT station_id, local_time::DATE AS local_date,
           sum(change) OVER (PARTITION BY station_id, local_date ORDER BY slot) AS drift
    FROM changes
    WHERE abs(change) < 10
), swings AS (
    SELECT station_id, local_date, (greatest(max(drift), 0) - least(min(drift), 0))::BIGINT AS swing,
           -least(min(drift), 0)::BIGINT AS dip
    FROM drifts
    GROUP BY ALL
), listed AS (
    SELECT station_id, capacity FROM station_information
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY _extracted_at DESC, capacity DESC NULLS LAST) = 1
)
SELECT station_id, count(*) AS days, quantile_disc(swing, 0.9) AS docks_needed,
       quantile_disc(dip, 0.9) AS midnight_bikes_needed, capacity, capacity - docks_needed AS spare_docks
FROM swings
LEFT JOIN listed USING (station_id)
GROUP BY station_id, capacity
