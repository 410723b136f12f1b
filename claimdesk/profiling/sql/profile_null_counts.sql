-- The null and NaN values in every column of the four raw sources.
WITH losses AS (
    SELECT * EXCLUDE (export_date) FROM loss_reports
),
attributes AS (
    SELECT fields.uic_code, fields.alias_libelle_noncontraint, fields.latitude_entreeprincipale_wgs84,
           fields.longitude_entreeprincipale_wgs84, fields.commune_code, fields.commune_libellemin,
           fields.departement_numero, fields.departement_libellemin, fields.adresse_cp, fields.gare_nbpltf,
           fields.segmentdrg_libelle
    FROM station_records
),
readings AS (
    SELECT * REPLACE (if(isnan(min_temperature), NULL, min_temperature) AS min_temperature,
                      if(isnan(max_temperature), NULL, max_temperature) AS max_temperature,
                      if(isnan(avg_temperature), NULL, avg_temperature) AS avg_temperature)
    FROM county_temperatures
),
of_losses AS (
    UNPIVOT (SELECT 'loss_reports' AS source, count(*) AS n_rows, count(COLUMNS(*)) FROM losses)
    ON COLUMNS(* EXCLUDE (source, n_rows)) INTO NAME column_name VALUE n_present
),
of_found AS (
    UNPIVOT (SELECT 'found_objects' AS source, count(*) AS n_rows, count(COLUMNS(*)) FROM found_objects)
    ON COLUMNS(* EXCLUDE (source, n_rows)) INTO NAME column_name VALUE n_present
),
of_readings AS (
    UNPIVOT (SELECT 'county_temperatures' AS source, count(*) AS n_rows, count(COLUMNS(*)) FROM readings)
    ON COLUMNS(* EXCLUDE (source, n_rows)) INTO NAME column_name VALUE n_present
),
of_stations AS (
    UNPIVOT (SELECT 'station_records' AS source, count(*) AS n_rows, count(COLUMNS(*)) FROM attributes)
    ON COLUMNS(* EXCLUDE (source, n_rows)) INTO NAME column_name VALUE n_present
)
SELECT source, column_name, n_rows, n_rows - n_present AS n_missing
FROM (FROM of_losses UNION ALL FROM of_found UNION ALL FROM of_readings UNION ALL FROM of_stations)
