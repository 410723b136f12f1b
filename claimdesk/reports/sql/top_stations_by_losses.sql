-- The ten register names with the most declared losses.
WITH stations AS (
    SELECT fields.uic_code AS station_id, coalesce(fields.alias_libelle_noncontraint, 'NOT_A_STATION') AS station_name
    FROM station_records
    WHERE fields.uic_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fields.uic_code ORDER BY recordid) = 1
)
SELECT s.station_name, count(*) AS count
FROM loss_reports JOIN stations s USING (station_id)
WHERE station_id <> 'NOT_A_STATION'
GROUP BY 1
ORDER BY 2 DESC, 1
LIMIT 10
