-- Changes with their region and numbered UTC hour.
SELECT *, slot // 6 AS hour
FROM changes
JOIN station_regions USING (station_id)
