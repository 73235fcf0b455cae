SELECT feed, poll_id, system_id, fetched_at, reason FROM bike_verdicts WHERE reason IS NOT NULL
