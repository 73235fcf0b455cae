WITH kept AS (
    SELECT * FROM station_status
    WHERE num_bikes_disabled >= 0 AND num_bikes_available >= 0
    QUALIFY row_number() OVER (
        PARTITION BY station_id, _extracted_at ORDER BY num_bikes_disabled DESC, num_bikes_available DESC
    ) = 1
), days AS (
    SELECT station_id, timezone('America/New_York', _extracted_at)::DATE AS local_date,
           sum(num_bikes_disabled) AS disabled, nullif(sum(num_bikes_disabled) + sum(num_bikes_available), 0) AS fleet
    FROM kept
    GROUP BY ALL
)
SELECT today.station_id, today.local_date, today.disabled / today.fleet AS day_share,
       sum(week.disabled) / sum(week.fleet) AS week_share, count(*)::INT AS week_days,
       week_ago.disabled / week_ago.fleet AS week_ago_share
FROM days today
JOIN days week ON week.station_id = today.station_id AND today.local_date - week.local_date BETWEEN 0 AND 6
LEFT JOIN days week_ago ON week_ago.station_id = today.station_id AND week_ago.local_date = today.local_date - 7
GROUP BY ALL
