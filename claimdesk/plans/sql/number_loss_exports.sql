-- The loss facts under gapless ids, in order of export.
WITH stations AS (
    SELECT fields.uic_code AS station_id, fields.departement_numero AS county_code
    FROM station_records
    WHERE fields.uic_code <> 'NOT_A_STATION'
    QUALIFY row_number() OVER (PARTITION BY fields.uic_code ORDER BY recordid) = 1
    UNION ALL SELECT 'NOT_A_STATION', NULL
),
facts AS (
    SELECT date_and_time, s.station_id, property_nature, nullif(property_type, '') AS property_type, min_temperature,
           if(max_temperature < min_temperature, min_temperature, max_temperature) AS max_temperature,
           avg_temperature, export_date
    FROM loss_reports l
    JOIN stations s ON s.station_id = coalesce(l.station_id, 'NOT_A_STATION')
    LEFT JOIN county_temperatures r
           ON r.county_code = s.county_code AND reading_date = timezone('Europe/Paris', date_and_time)::DATE
)
SELECT row_number() OVER (ORDER BY export_date, date_and_time, station_id, property_nature, property_type)
           AS declaration_id, *
FROM facts
