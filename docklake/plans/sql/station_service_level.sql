WITH held AS (
    SELECT station_id, bikes, local_time::DATE AS first_date, _extracted_at AS since,
           least(lead(_extracted_at, 1, _extracted_at) OVER w, _extracted_at + INTERVAL 30 MINUTE) AS until
    FROM readings
    WINDOW w AS (PARTITION BY station_id ORDER BY _extracted_at)
), parts AS (
    SELECT *, epoch_us(least(until, timezone('America/New_York', (local_date + 1)::TIMESTAMP)))
              - epoch_us(greatest(since, timezone('America/New_York', local_date::TIMESTAMP))) AS micros
    FROM (SELECT *, unnest([first_date, first_date + 1]) AS local_date FROM held)
)
SELECT station_id, local_date, sum(micros) / 1e6 AS observed_seconds,
       sum(if(bikes = 0, micros, 0)) / 1e6 AS empty_seconds,
       sum(if(bikes > 0, micros, 0)) / sum(micros) AS availability, sum(bikes * micros) / sum(micros) AS mean_bikes
FROM parts
WHERE micros > 0
GROUP BY ALL
