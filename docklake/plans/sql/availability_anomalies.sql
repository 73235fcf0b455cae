WITH centred AS (
    SELECT *, (station_id, hour(local_time), isodow(local_time) >= 6) AS peers,
           median(bikes::DOUBLE) OVER (PARTITION BY peers) AS usual_bikes
    FROM readings
)
SELECT station_id, _extracted_at, bikes, usual_bikes,
       median(abs(bikes - usual_bikes)) OVER (PARTITION BY peers) AS spread
FROM centred
QUALIFY count(*) OVER (PARTITION BY peers) >= 20 AND abs(bikes - usual_bikes) > 5 * greatest(spread, 1)
