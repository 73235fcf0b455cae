WITH observations AS (
    SELECT DISTINCT ON (region_id, dt) region_id, dt, temp
    FROM weather_readings
    WHERE temp BETWEEN -60 AND 60 AND abs(dt::HUGEINT - epoch_us(_extracted_at) // 1000000) <= 86400
    ORDER BY _extracted_at DESC, temp DESC
), spans AS (
    SELECT *, lead(dt) OVER w - dt AS span, lead(temp) OVER w - temp AS rise
    FROM observations
    WINDOW w AS (PARTITION BY region_id ORDER BY dt)
)
SELECT region_id, to_timestamp(dt) AS mark_at, temp, 0::BIGINT AS span_seconds FROM observations WHERE dt % 600 = 0
UNION ALL
SELECT region_id, to_timestamp(mark), temp + rise * (mark - dt) / span, span
FROM (SELECT *, unnest(range(dt - dt % 600 + 600, dt + span, 600)) AS mark FROM spans WHERE span <= 3 * 3600)
