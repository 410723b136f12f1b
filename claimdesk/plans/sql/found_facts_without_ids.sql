-- The rows of the found-object fact table, but for their arbitrary ids.
WITH stations AS (
    SELECT fields.uic_code AS station_id, fields.departement_numero AS county_code
    FROM station_records
    WHERE fields.uic_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fields.uic_code ORDER BY recordid) = 1
),
readings AS (
    SELECT reading_date, county_code, min_temperature, avg_temperature,
           CASE WHEN min_temperature > max_temperature THEN min_temperature ELSE max_temperature END AS max_temperature
    FROM county_temperatures
),
repaired AS (
    SELECT * REPLACE (
        CASE WHEN recovery_date < date_and_time THEN date_and_time ELSE recovery_date END AS recovery_date
    )
    FROM found_objects
)
SELECT f.date_and_time, coalesce(f.station_id, 'NOT_A_STATION') AS station_id, f.property_nature,
       nullif(f.property_type, '') AS property_type, f.recovery_date,
       (floor(epoch(recovery_date)) - floor(epoch(date_and_time))) / 3600 AS delay_before_recovery,
       r.min_temperature, r.max_temperature, r.avg_temperature
FROM repaired f
LEFT JOIN stations s ON s.station_id = f.station_id AND s.station_id <> 'NOT_A_STATION'
LEFT JOIN readings r ON r.county_code = s.county_code
      AND r.reading_date = timezone('Europe/Paris', f.date_and_time)::DATE
WHERE s.station_id IS NOT NULL OR coalesce(f.station_id, 'NOT_A_STATION') = 'NOT_A_STATION'
