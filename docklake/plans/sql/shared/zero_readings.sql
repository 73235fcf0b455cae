-- Zero readings of bikes ('empty') and docks ('full'), numbered by episode, with the time of a close successor.
WITH counts AS (
    SELECT station_id, kind, _extracted_at, max(available) AS available
    FROM (
        SELECT station_id, _extracted_at, unnest(['empty', 'full']) AS kind,
               unnest([num_bikes_available, num_docks_available]) AS available
        FROM station_status
    )
    WHERE available >= 0
    GROUP BY ALL
), steps AS (
    SELECT *,
           (lag(available) OVER w = 0 AND _extracted_at <= lag(_extracted_at) OVER w + INTERVAL 30 MINUTE) AS goes_on,
           if(lead(_extracted_at) OVER w <= _extracted_at + INTERVAL 30 MINUTE, lead(_extracted_at) OVER w, NULL)
               AS next_at
    FROM counts
    WINDOW w AS (PARTITION BY station_id, kind ORDER BY _extracted_at)
)
SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY station_id, kind ORDER BY _extracted_at) AS episode
FROM steps
WHERE available = 0
