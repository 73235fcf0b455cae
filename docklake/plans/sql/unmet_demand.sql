WITH intervals AS (
    SELECT station_id, bikes = change AS was_empty, if(NOT was_empty, greatest(-change, 0), NULL) AS taken,
           coalesce(
               avg(taken) OVER (PARTITION BY station_id, isodow(local_time) >= 6, hour(local_time)),
               avg(taken) OVER (PARTITION BY station_id)
           ) AS usually_taken
    FROM changes
    WHERE abs(change) < 10
)
SELECT station_id, count(*) AS intervals, count(*) FILTER (was_empty) AS empty_intervals,
       sum(taken)::BIGINT AS departures, sum(if(was_empty, usually_taken, 0)) AS lost_departures,
       lost_departures / nullif(lost_departures + departures, 0) AS lost_share
FROM intervals
GROUP BY station_id
HAVING count(taken) > 0
