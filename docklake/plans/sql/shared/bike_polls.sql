-- Each bike-feed poll once, with its array of records. Of repeated keys the last is taken.
WITH polls AS (
    SELECT DISTINCT *
    FROM (
        SELECT 'status' AS feed, 'stations' AS array_key, * FROM status_polls
        UNION ALL SELECT 'stations', 'stations', * FROM station_polls
        UNION ALL SELECT 'regions', 'regions', * FROM region_polls
    )
    LEFT JOIN strict_json USING (body)
), envelopes AS (
    SELECT *, json_extract(document, '$.*')[-list_position(list_reverse(json_keys(document)), 'data')] AS envelope
    FROM polls
)
SELECT *, json_extract(envelope, '$.*')[-list_position(list_reverse(json_keys(envelope)), array_key)] AS records
FROM envelopes
