WITH samples AS (
    SELECT region_id, hour, hour(local_time) AS local_hour, temp, rain, avg(abs(change)) AS movement
    FROM region_changes
    JOIN hourly_weather USING (region_id, hour)
    GROUP BY ALL
), centred AS (
    SELECT region_id, temp - avg(temp) OVER w AS t, rain - avg(rain) OVER w AS r, movement - avg(movement) OVER w AS y
    FROM samples
    WINDOW w AS (PARTITION BY region_id, local_hour)
), sums AS (
    SELECT region_id, count(*) AS samples, sum(t * t) AS tt, sum(r * r) AS rr, sum(t * r) AS tr, sum(t * y) AS ty,
           sum(r * y) AS ry, if(tt * rr - tr * tr > 1e-9, tt * rr - tr * tr, NULL) AS determinant
    FROM centred
    GROUP BY region_id
)
SELECT region_id, samples, (rr * ty - tr * ry) / determinant AS temp_slope,
       (tt * ry - tr * ty) / determinant AS rain_slope
FROM sums
WHERE samples >= 48
