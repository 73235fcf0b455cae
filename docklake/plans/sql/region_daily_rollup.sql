WITH kept AS (
    SELECT station_id, coalesce(region_id, 'unknown') AS region_id,
           timezone('America/New_York', _extracted_at)::DATE AS local_date,
           num_bikes_available AS bikes, num_ebikes_available AS ebikes
    FROM station_status
    LEFT JOIN station_regions USING (station_id)
    WHERE bikes >= 0
    QUALIFY row_number() OVER (PARTITION BY station_id, _extracted_at ORDER BY bikes DESC, ebikes DESC NULLS LAST) = 1
)
SELECT ['region_date', 'region', 'date', 'total'][grouping(region_id, local_date) + 1] AS grain, region_id, local_date,
       count(*) AS readings, count(DISTINCT station_id) AS stations, avg(bikes) AS mean_bikes,
       avg((bikes = 0)::INT) AS empty_share,
       sum(ebikes) FILTER (ebikes BETWEEN 0 AND bikes) / nullif(sum(bikes) FILTER (ebikes BETWEEN 0 AND bikes), 0)
           AS ebike_share
FROM kept
GROUP BY CUBE (region_id, local_date)
HAVING count(*) > 0
