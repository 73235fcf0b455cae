WITH waits AS (
    SELECT *, timezone('America/New_York', fetched_at)::DATE AS poll_date,
           epoch_us(fetched_at) - lag(epoch_us(fetched_at))
               OVER (PARTITION BY feed, system_id, poll_date, reason ORDER BY fetched_at) AS wait
    FROM bike_verdicts
)
SELECT feed, system_id, poll_date, count(*) AS polls, count(*) FILTER (reason = 'transport') AS transport_failures,
       count(*) FILTER (reason = 'http_status') AS http_failures,
       count(reason) - transport_failures - http_failures AS content_failures, polls - count(reason) AS accepted,
       accepted / polls AS success_rate, max(wait) FILTER (reason IS NULL) // 1000000 AS longest_gap_seconds
FROM waits
GROUP BY feed, system_id, poll_date
