SELECT region_id, count(*) FILTER (is_dev) AS dev_rows, count(*) FILTER (NOT is_dev) AS prod_rows
FROM (SELECT region_id, true AS is_dev FROM loaded_regions UNION ALL SELECT region_id, false FROM system_regions)
GROUP BY region_id
