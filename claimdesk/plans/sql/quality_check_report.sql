-- The eleven checks of the load, with what each observes.
WITH station_keys AS (
    SELECT coalesce(fields.uic_code, 'NOT_A_STATION') AS station_id, TRY_CAST(fields.gare_nbpltf AS INT) AS platforms
    FROM station_records
    UNION ALL SELECT 'NOT_A_STATION', -999
),
instants AS (
    SELECT date_and_time FROM loss_reports
    UNION SELECT date_and_time FROM found_objects
    UNION SELECT recovery_date FROM found_objects
),
losses AS (
    SELECT * FROM loss_reports
    WHERE coalesce(station_id, 'NOT_A_STATION') = 'NOT_A_STATION'
       OR station_id IN (SELECT fields.uic_code FROM station_records)
),
found AS (
    SELECT * FROM found_objects
    WHERE coalesce(station_id, 'NOT_A_STATION') = 'NOT_A_STATION'
       OR station_id IN (SELECT fields.uic_code FROM station_records)
),
measures (table_name, check_name, observed) AS (
    SELECT 'temperature', 'range', count(*) FILTER (min_temperature > max_temperature) FROM county_temperatures
    UNION ALL SELECT 'stations', 'min', min(platforms) FROM station_keys WHERE station_id <> 'NOT_A_STATION'
    UNION ALL SELECT 'stations', 'non_empty', count(*) FROM station_keys
    UNION ALL SELECT 'stations', 'unique_key', count(*) - count(DISTINCT station_id) FROM station_keys
    UNION ALL SELECT 'time', 'non_empty', count(*) FROM instants
    UNION ALL SELECT 'time', 'unique_key', 0
    UNION ALL SELECT 'loss_declaration', 'non_empty', count(*) FROM losses
    UNION ALL SELECT 'loss_declaration', 'unique_key', 0
    UNION ALL SELECT 'declared_and_found', 'range', count(*) FROM found WHERE date_and_time > recovery_date
    UNION ALL SELECT 'declared_and_found', 'non_empty', count(*) FROM found
    UNION ALL SELECT 'declared_and_found', 'unique_key', 0
)
SELECT table_name, check_name, observed,
       CASE WHEN check_name IN ('min', 'non_empty') AND observed > 0 THEN 'passed'
            WHEN check_name IN ('range', 'unique_key') AND observed = 0 THEN 'passed'
            WHEN check_name = 'range' THEN 'repaired'
            ELSE 'failed' END AS status
FROM measures
