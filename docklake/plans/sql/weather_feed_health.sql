WITH polls AS (
    SELECT *, timezone('America/New_York', fetched_at)::DATE AS poll_date,
           epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (
               PARTITION BY region_id, poll_date, reason IS NULL ORDER BY fetched_at
           ) AS wait
    FROM weather_verdicts
)
SELECT region_id, poll_date, count(*) AS polls, count(*) FILTER (reason = 'transport') AS transport_failures,
       count(*) FILTER (reason = 'http_status') AS http_failures,
       count(*) FILTER (reason NOT IN ('transport', 'http_status')) AS content_failures,
       count(*) FILTER (reason IS NULL) AS accepted, accepted / count(*) AS success_rate,
       max(wait) FILTER (reason IS NULL) // 1000000 AS longest_gap_seconds
FROM polls
GROUP BY region_id, poll_date
