-- The bodies that are exactly one JSON value. json_valid alone would also take NaN, Infinity and trailing commas.
SELECT body, body::JSON AS document
FROM (
    SELECT body FROM status_polls UNION SELECT body FROM station_polls
    UNION SELECT body FROM region_polls UNION SELECT body FROM weather_polls
)
WHERE json_valid(body)
    AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
