-- Both fact tables as loaded from downloads, but for their ids. It builds on the statements of the ingest jobs.
-- Records of one station within one file must agree, as their order isn't known here.
WITH stations AS (
    SELECT station_id, station_name, station_county_code AS county_code
    FROM ingest_station_json JOIN station_files USING (download_id)
    WHERE station_id <> 'NOT_A_STATION'
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY fetched_on DESC, download_id DESC) = 1
    UNION ALL SELECT 'NOT_A_STATION', 'NOT_A_STATION', NULL
),
readings AS (
    FROM temperature_lines
    QUALIFY row_number() OVER (PARTITION BY reading_date, county_code ORDER BY file_id DESC, line_no DESC) = 1
),
records AS (
    SELECT 'loss_declaration' AS table_name, * FROM ingest_loss_csv
    UNION ALL BY NAME SELECT 'declared_and_found' AS table_name, * FROM ingest_found_csv
)
SELECT table_name, date_and_time, s.station_id, property_nature, nullif(property_type, '') AS property_type,
       if(f.recovery_date < date_and_time, date_and_time, f.recovery_date) AS recovery_date,
       if(f.recovery_date < date_and_time, 0, floor(epoch(f.recovery_date)) - floor(epoch(date_and_time))) / 3600
           AS delay_before_recovery,
       min_temperature, if(max_temperature < min_temperature, min_temperature, max_temperature) AS max_temperature,
       avg_temperature, s.station_name, year(timezone('Europe/Paris', date_and_time))::INT AS year
FROM records f
JOIN stations s ON s.station_id = coalesce(f.station_id, 'NOT_A_STATION')
LEFT JOIN readings r ON r.county_code = s.county_code AND reading_date = timezone('Europe/Paris', date_and_time)::DATE
