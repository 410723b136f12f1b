-- The percentage of found objects that were recovered, per register name with any recovery.
WITH stations AS (
    SELECT fields.uic_code AS station_id, coalesce(fields.alias_libelle_noncontraint, 'NOT_A_STATION') AS station_name
    FROM station_records
    WHERE fields.uic_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fields.uic_code ORDER BY recordid) = 1
)
SELECT s.station_name, 100 * count(recovery_date) / count(*) AS recovery_rate
FROM found_objects JOIN stations s USING (station_id)
WHERE station_id <> 'NOT_A_STATION'
GROUP BY 1
HAVING count(recovery_date) > 0
