WITH rosters AS (
    SELECT system_id, poll_id, fetched_at, list(DISTINCT record_id) AS ids
    FROM accepted_records
    WHERE feed = 'stations'
    GROUP BY ALL
), steps AS (
    SELECT *, lag(ids) OVER w AS ids_before, lag(fetched_at) OVER w AS previous_at
    FROM rosters
    WINDOW w AS (PARTITION BY system_id ORDER BY fetched_at, poll_id)
)
SELECT poll_id, station_id, system_id, if(station_id IN ids, 'added', 'removed') AS change_type,
       fetched_at AS changed_at, previous_at
FROM (SELECT *, unnest(ids || ids_before) AS station_id FROM steps WHERE previous_at IS NOT NULL)
WHERE (station_id IN ids) <> (station_id IN ids_before)
