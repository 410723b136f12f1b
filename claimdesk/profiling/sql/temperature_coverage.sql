-- Losses and finds per year and the first reason why they get no temperature.
WITH records AS (
    SELECT 'loss_reports' AS source, date_and_time, station_id, property_nature, property_type, NULL AS recovery_date
    FROM loss_reports
    UNION ALL
    SELECT 'found_objects', date_and_time, station_id, property_nature, property_type, recovery_date FROM found_objects
),
stations AS (
    SELECT fields.uic_code AS station_id, fields.departement_numero AS county_code
    FROM station_records
    WHERE fields.uic_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fields.uic_code ORDER BY recordid) = 1
)
SELECT source, year(timezone('Europe/Paris', date_and_time))::INT AS year,
       CASE WHEN coalesce(r.station_id, 'NOT_A_STATION') = 'NOT_A_STATION' THEN 'no_station'
            WHEN s.station_id IS NULL THEN 'unknown_station'
            WHEN date_and_time IS NULL THEN 'no_time'
            WHEN s.county_code IS NULL OR s.county_code NOT IN (SELECT county_code FROM county_temperatures)
                THEN 'no_county'
            WHEN t.county_code IS NULL THEN 'no_reading'
            WHEN t.avg_temperature IS NULL OR isnan(t.avg_temperature) THEN 'no_value'
            ELSE 'covered' END AS outcome,
       count(*) AS n_rows
FROM records r
LEFT JOIN stations s ON s.station_id = r.station_id
LEFT JOIN county_temperatures t
    ON t.county_code = s.county_code AND t.reading_date = timezone('Europe/Paris', date_and_time)::DATE
GROUP BY 1, 2, 3
