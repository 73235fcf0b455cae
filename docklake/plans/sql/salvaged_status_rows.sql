SELECT poll_id, record_index, field['station_id'] AS station_id,
       field['num_bikes_available']::INT AS num_bikes_available,
       field['num_ebikes_available']::INT AS num_ebikes_available,
       field['num_bikes_disabled']::INT AS num_bikes_disabled,
       field['num_docks_available']::INT AS num_docks_available,
       field['num_docks_disabled']::INT AS num_docks_disabled,
       field['is_installed']::INT AS is_installed, field['is_renting']::INT AS is_renting,
       field['is_returning']::INT AS is_returning, field['last_reported']::BIGINT AS last_reported,
       field['eightd_has_available_keys']::BOOLEAN AS eightd_has_available_keys,
       field['legacy_id'] AS legacy_id, fetched_at AS _extracted_at
FROM bike_fields
JOIN bike_verdicts USING (feed, poll_id)
WHERE feed = 'status' AND reason IN ('type_mismatch', 'null_key') AND misfits IS NOT TRUE AND record_id IS NOT NULL
