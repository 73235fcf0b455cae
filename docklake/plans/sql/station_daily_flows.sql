SELECT station_id, local_time::DATE AS local_date, count(*) AS intervals,
       sum(if(change < 0, -change, 0))::BIGINT AS departures, sum(if(change > 0, change, 0))::BIGINT AS arrivals,
       arrivals - departures AS net_flow,
       (sum(net_flow) OVER (PARTITION BY station_id ORDER BY local_date))::BIGINT AS running_net
FROM changes
GROUP BY station_id, local_date
