-- Each weather poll once, with the first reason to reject it, if any, and its values as a map of texts.
SELECT poll_id, region_id, fetched_at, body, field,
       CASE
           WHEN error IS NOT NULL THEN 'transport'
           WHEN http_status BETWEEN 400 AND 599 THEN 'http_status'
           WHEN all_fit IS NULL THEN 'malformed_json'
           WHEN absent IS NOT NULL THEN 'missing_path'
           WHEN NOT all_fit THEN 'type_mismatch'
       END AS reason,
       if(reason = 'missing_path', absent, []) AS missing_paths
FROM (SELECT DISTINCT * FROM weather_polls)
LEFT JOIN (
    SELECT poll_id, bool_and(fits) AS all_fit, list(path ORDER BY place) FILTER (required AND kind IS NULL) AS absent,
           map_from_entries(list((path, value ->> '$'))) AS field
    FROM weather_values
    GROUP BY poll_id
) USING (poll_id)
