-- Activity per station category and platform count, idle stations included.
WITH records AS (
    SELECT 'loss_reports' AS source, date_and_time, station_id, property_nature, property_type, NULL AS recovery_date
    FROM loss_reports
    UNION ALL
    SELECT 'found_objects', date_and_time, station_id, property_nature, property_type, recovery_date FROM found_objects
),
stations AS (
    SELECT fields.uic_code AS station_id, fields.segmentdrg_libelle AS station_category, fields.gare_nbpltf AS platforms
    FROM station_records
    WHERE fields.uic_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fields.uic_code ORDER BY recordid) = 1
)
SELECT station_category, platforms, count(DISTINCT s.station_id) AS stations,
       count(DISTINCT r.station_id) AS active_stations,
       count(*) FILTER (source = 'loss_reports') AS losses, count(*) FILTER (source = 'found_objects') AS found,
       losses / count(DISTINCT s.station_id) AS losses_per_station,
       100 * count(recovery_date) / nullif(found, 0) AS recovery_rate
FROM stations s LEFT JOIN records r ON r.station_id = s.station_id
GROUP BY 1, 2
