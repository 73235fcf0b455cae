-- The declared fields of the bike feeds, and the kind of value that each takes.
SELECT feed, takes, unnest(field_names) AS field_name
FROM (VALUES
    ('status', 'text', ['station_id', 'legacy_id']),
    ('status', 'int', ['num_bikes_available', 'num_ebikes_available', 'num_bikes_disabled', 'num_docks_available',
                       'num_docks_disabled', 'is_installed', 'is_renting', 'is_returning']),
    ('status', 'bigint', ['last_reported']),
    ('status', 'boolean', ['eightd_has_available_keys']),
    ('stations', 'text', ['station_id', 'name', 'short_name', 'region_id', 'station_type', 'external_id']),
    ('stations', 'number', ['lat', 'lon']),
    ('stations', 'int', ['capacity']),
    ('stations', 'boolean', ['has_kiosk', 'electric_bike_surcharge_waiver', 'eightd_has_key_dispenser']),
    ('stations', 'array', ['rental_methods', 'eightd_station_services']),
    ('stations', 'object', ['rental_uris']),
    ('regions', 'text', ['region_id', 'name'])
) AS declared(feed, takes, field_names)
