-- Rows, repeats and date spans of the four raw sources.
WITH losses AS (
    SELECT * EXCLUDE (export_date) FROM loss_reports
),
attributes AS (
    SELECT fields.uic_code, fields.alias_libelle_noncontraint, fields.latitude_entreeprincipale_wgs84,
           fields.longitude_entreeprincipale_wgs84, fields.commune_code, fields.commune_libellemin,
           fields.departement_numero, fields.departement_libellemin, fields.adresse_cp, fields.gare_nbpltf,
           fields.segmentdrg_libelle
    FROM station_records
)
SELECT 'loss_reports' AS source, count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM losses)) AS duplicate_rows,
       count(*) - count(DISTINCT row(date_and_time, station_id, property_nature)) AS duplicate_keys,
       min(timezone('Europe/Paris', date_and_time)::DATE) AS first_day,
       max(timezone('Europe/Paris', date_and_time)::DATE) AS last_day,
       NULL::DATE AS first_recovery_day, NULL::DATE AS last_recovery_day
FROM losses
UNION ALL
SELECT 'found_objects', count(*),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM found_objects)),
       count(*) - count(DISTINCT row(date_and_time, station_id, property_nature, property_type)),
       min(timezone('Europe/Paris', date_and_time)::DATE),
       max(timezone('Europe/Paris', date_and_time)::DATE),
       min(timezone('Europe/Paris', recovery_date)::DATE),
       max(timezone('Europe/Paris', recovery_date)::DATE)
FROM found_objects
UNION ALL
SELECT 'county_temperatures', count(*),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM county_temperatures)),
       count(*) - count(DISTINCT row(reading_date, county_code)),
       min(reading_date),
       max(reading_date),
       NULL, NULL
FROM county_temperatures
UNION ALL
SELECT 'station_records', count(*),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM attributes)),
       count(*) - count(DISTINCT row(uic_code)),
       NULL, NULL,
       NULL, NULL
FROM attributes
