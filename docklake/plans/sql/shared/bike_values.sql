-- The last value under each key of each record, and whether it fits its column.
WITH members AS (
    SELECT * FROM (
        SELECT feed, poll_id, record_index, unnest(json_keys(record)) AS field_name,
               generate_subscripts(json_keys(record), 1) AS place,
               unnest(json_extract(record, '$.*')) AS value, unnest(json_type(record, '$.*')) AS kind
        FROM bike_records
    )
    QUALIFY place = max(place) OVER (PARTITION BY feed, poll_id, record_index, field_name)
)
SELECT *, takes IS NOT NULL AS declared,
       CASE
           WHEN takes IS NULL OR takes = 'text' OR kind = 'NULL' THEN true
           WHEN takes = 'int' THEN kind LIKE '%BIGINT' AND TRY_CAST(value AS INT) IS NOT NULL
           WHEN takes = 'bigint' THEN kind LIKE '%BIGINT' AND TRY_CAST(value AS BIGINT) IS NOT NULL
           ELSE takes = json_type
       END AS fits
FROM members
JOIN json_types USING (kind)
LEFT JOIN bike_columns USING (feed, field_name)
