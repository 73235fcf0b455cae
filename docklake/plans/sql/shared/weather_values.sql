-- For each weather poll, once: the last value at each declared path, and whether it fits. kind is null if it is absent.
WITH polls AS (
    SELECT DISTINCT poll_id, document FROM weather_polls JOIN strict_json USING (body)
), nodes AS (
    SELECT poll_id, replace(node.fullkey[3:], '"', '') AS path, node.type AS kind, node.value
    FROM polls, json_tree(document) node
    QUALIFY node.id = max(node.id) OVER (PARTITION BY poll_id, node.fullkey)
), declared(place, path, takes, required) AS (
    VALUES (1, 'main.temp', 'number', true), (2, 'main.feels_like', 'number', true),
           (3, 'main.humidity', 'int', true), (4, 'main.pressure', 'int', true), (5, 'wind.speed', 'number', true),
           (6, 'wind.deg', 'int', false), (7, 'rain', 'object', false), (8, 'rain.1h', 'number', false),
           (9, 'visibility', 'int', false), (10, 'clouds.all', 'int', true), (11, 'weather[0].main', 'text', true),
           (12, 'weather[0].description', 'text', true), (13, 'dt', 'bigint', true)
)
SELECT * EXCLUDE (document),
       CASE
           WHEN kind IS NULL OR takes = 'text' OR (kind = 'NULL' AND path <> 'rain') THEN true
           WHEN takes = 'int' THEN kind LIKE '%BIGINT' AND TRY_CAST(value AS INT) IS NOT NULL
           WHEN takes = 'bigint' THEN kind LIKE '%BIGINT' AND TRY_CAST(value AS BIGINT) IS NOT NULL
           ELSE takes = json_type
       END AS fits
FROM (SELECT * FROM polls, declared)
LEFT JOIN nodes USING (poll_id, path)
LEFT JOIN json_types USING (kind)
