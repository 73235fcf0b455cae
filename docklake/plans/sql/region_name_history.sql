WITH names AS (
    SELECT region_id, _extracted_at, max(name) AS name FROM system_regions GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY _extracted_at)
              - row_number() OVER (PARTITION BY region_id, name ORDER BY _extracted_at) AS period
    FROM names
)
SELECT region_id, name, min(_extracted_at) AS valid_from,
       lead(min(_extracted_at)) OVER (PARTITION BY region_id ORDER BY min(_extracted_at)) AS valid_to,
       count(*) AS snapshots
FROM numbered
GROUP BY region_id, name, period
