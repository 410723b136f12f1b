-- Every loss and find, with its station resolved, its nature respelled and a missing type filled in.
WITH stations AS (
    SELECT fields.uic_code AS code, lower(trim(nfc_normalize(fields.alias_libelle_noncontraint), ' ')) AS name_key
    FROM station_records
    WHERE fields.uic_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fields.uic_code ORDER BY recordid) = 1
),
unique_names AS (
    SELECT name_key, min(code) AS code FROM stations GROUP BY name_key HAVING count(*) = 1
),
records AS (
    SELECT *, lower(trim(nfc_normalize(property_nature), ' ')) AS nature_key,
           repeat('0', greatest(10 - length(trim(station_id, ' ')), 0)) || trim(station_id, ' ') AS restored,
           CASE WHEN station_id IS NULL THEN lower(trim(nfc_normalize(station_name), ' ')) END AS typed_key
    FROM (
        SELECT 'loss_reports' AS source, * FROM loss_reports
        UNION ALL BY NAME
        SELECT 'found_objects' AS source, * FROM found_objects
    )
),
usual_natures AS (
    SELECT DISTINCT ON (nature_key) nature_key, property_nature AS usual_nature
    FROM (SELECT nature_key, property_nature, count(*) AS n FROM records GROUP BY ALL)
    ORDER BY nature_key, n DESC, property_nature
),
usual_types AS (
    SELECT DISTINCT ON (nature_key) nature_key, property_type AS usual_type
    FROM (SELECT nature_key, property_type, count(*) AS n FROM records WHERE property_type IS NOT NULL GROUP BY ALL)
    ORDER BY nature_key, n DESC, property_type
)
SELECT source, date_and_time, station_name, coalesce(s.code, u.code, r.station_id) AS station_id,
       usual_nature AS property_nature, coalesce(r.property_type, usual_type) AS property_type,
       recording_type, export_date, recovery_date,
       concat_ws(
           ',',
           CASE WHEN coalesce(s.code, u.code) IS NOT NULL THEN 'station_id' END,
           CASE WHEN usual_nature <> r.property_nature THEN 'property_nature' END,
           CASE WHEN r.property_type IS NULL AND usual_type IS NOT NULL THEN 'property_type' END
       ) AS fixed
FROM records r
LEFT JOIN stations s ON s.code = restored AND r.station_id <> restored
LEFT JOIN unique_names u ON u.name_key = typed_key
LEFT JOIN usual_natures USING (nature_key)
LEFT JOIN usual_types USING (nature_key)
