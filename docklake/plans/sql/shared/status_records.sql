-- The rows that loading status_polls appends, with their poll and their place in it.
-- DuckDB may push a filter on these columns below the join, where it meets the misfits of rejected polls.
SELECT poll_id, record_index, field['station_id'] AS station_id,
       try_cast(field['num_bikes_available'] AS INT) AS num_bikes_available,
       try_cast(field['num_ebikes_available'] AS INT) AS num_ebikes_available,
       try_cast(field['num_bikes_disabled'] AS INT) AS num_bikes_disabled,
       try_cast(field['num_docks_available'] AS INT) AS num_docks_available,
       try_cast(field['num_docks_disabled'] AS INT) AS num_docks_disabled,
       try_cast(field['is_installed'] AS INT) AS is_installed,
       try_cast(field['is_renting'] AS INT) AS is_renting,
       try_cast(field['is_returning'] AS INT) AS is_returning,
       try_cast(field['last_reported'] AS BIGINT) AS last_reported,
       try_cast(field['eightd_has_available_keys'] AS BOOLEAN) AS eightd_has_available_keys,
       field['legacy_id'] AS legacy_id, fetched_at AS _extracted_at
FROM status_polls
JOIN accepted_records USING (poll_id, fetched_at)
WHERE feed = 'status'
