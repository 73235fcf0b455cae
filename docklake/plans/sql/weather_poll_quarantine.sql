SELECT poll_id, region_id, fetched_at, reason, missing_paths FROM weather_verdicts WHERE reason IS NOT NULL
