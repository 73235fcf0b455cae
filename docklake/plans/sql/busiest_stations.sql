WITH turnovers AS (
    SELECT region_id, local_time::DATE AS local_date, station_id, sum(abs(change))::BIGINT AS turnover
    FROM region_changes
    GROUP BY ALL
    HAVING turnover > 0
)
SELECT region_id, local_date, (row_number() OVER (region_day ORDER BY turnover DESC, station_id))::INT AS place,
       station_id, turnover, turnover / sum(turnover) OVER region_day AS region_share
FROM turnovers
WINDOW region_day AS (PARTITION BY region_id, local_date)
QUALIFY place <= 3
