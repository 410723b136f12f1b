-- The loss facts whose temperatures the revisions change.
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
latest AS (
    SELECT * FROM temperature_revisions
    QUALIFY row_number() OVER (PARTITION BY reading_date, county_code ORDER BY published_on DESC, revision_id DESC) = 1
),
revised AS (
    SELECT reading_date, county_code, min_temperature, avg_temperature,
           CASE WHEN min_temperature > max_temperature THEN min_temperature ELSE max_temperature END AS max_temperature
    FROM latest
)
SELECT l.date_and_time, l.station_id, l.property_nature, nullif(l.property_type, '') AS property_type,
       n.min_temperature, n.max_temperature, n.avg_temperature, o.avg_temperature AS old_avg_temperature
FROM loss_reports l
JOIN stations s USING (station_id)
JOIN revised n ON n.county_code = s.county_code AND n.reading_date = timezone('Europe/Paris', l.date_and_time)::DATE
LEFT JOIN readings o ON o.county_code = n.county_code AND o.reading_date = n.reading_date
WHERE n.min_temperature IS DISTINCT FROM o.min_temperature
   OR n.max_temperature IS DISTINCT FROM o.max_temperature
   OR n.avg_temperature IS DISTINCT FROM o.avg_temperature
