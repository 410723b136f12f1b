-- The typed codes and names that lead to no listed station, and the station that each stands for.
WITH stations AS (
    SELECT fields.uic_code AS code, lower(trim(nfc_normalize(fields.alias_libelle_noncontraint), ' ')) AS name_key
    FROM station_records
    WHERE fields.uic_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fields.uic_code ORDER BY recordid) = 1
),
pairs AS (
    SELECT station_id, station_name, count(*) AS n_rows,
           repeat('0', greatest(10 - length(trim(station_id, ' ')), 0)) || trim(station_id, ' ') AS restored,
           CASE WHEN station_id IS NULL THEN lower(trim(nfc_normalize(station_name), ' ')) END AS typed_key
    FROM (FROM loss_reports UNION ALL BY NAME FROM found_objects)
    WHERE (station_id IS NULL AND station_name IS NOT NULL)
       OR (station_id <> 'NOT_A_STATION' AND station_id NOT IN (SELECT code FROM stations))
    GROUP BY station_id, station_name
)
SELECT station_id, station_name, CASE WHEN count(code) = 1 THEN min(code) END AS resolved_id,
       CASE WHEN count(code) = 0 THEN 'unresolved'
            WHEN count(code) > 1 THEN 'ambiguous_name'
            WHEN station_id IS NULL THEN 'unique_name'
            ELSE 'restored_code' END AS method,
       n_rows
FROM pairs LEFT JOIN stations ON code = restored OR name_key = typed_key
GROUP BY station_id, station_name, n_rows
