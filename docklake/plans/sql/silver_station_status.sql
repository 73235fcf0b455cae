WITH valid AS (
    SELECT station_id, last_reported, _extracted_at, num_bikes_available AS bikes, num_docks_available AS docks,
           num_ebikes_available AS ebikes,
           (is_installed = 1 AND is_renting = 1 AND is_returning = 1) IS TRUE AS in_service,
           epoch_us(_extracted_at) // 1000000 AS polled
    FROM station_status
    WHERE bikes >= 0 AND docks >= 0 AND last_reported BETWEEN polled - 30 * 86400 AND polled + 600
)
SELECT station_id, to_timestamp(last_reported) AS reported_at, bikes, docks, ebikes, in_service,
       _extracted_at AS first_seen, max(_extracted_at) OVER report AS last_seen,
       count(DISTINCT _extracted_at) OVER report AS times_seen
FROM valid
WINDOW report AS (PARTITION BY station_id, last_reported)
QUALIFY row_number() OVER (
    report ORDER BY _extracted_at, bikes DESC, docks DESC, ebikes DESC NULLS LAST, in_service DESC
) = 1
