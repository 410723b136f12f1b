-- Both fact tables after a refresh, but for their ids. It builds on the statements of the merge and the upsert.
WITH stations AS (
    SELECT fields.uic_code AS station_id, coalesce(fields.alias_libelle_noncontraint, 'NOT_A_STATION') AS station_name,
           fields.departement_numero AS county_code
    FROM (FROM station_records UNION ALL BY NAME FROM station_editions)
    WHERE fields.uic_code <> 'NOT_A_STATION'
    QUALIFY row_number() OVER (PARTITION BY fields.uic_code ORDER BY edition_year DESC NULLS FIRST, recordid) = 1
    UNION ALL SELECT 'NOT_A_STATION', 'NOT_A_STATION', NULL
),
readings AS (
    FROM upsert_temperatures
),
records AS (
    SELECT 'loss_declaration' AS table_name, * FROM loss_reports
    UNION ALL BY NAME SELECT 'declared_and_found' AS table_name, * FROM merge_found_updates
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
