-- Losses, finds and recoveries per day and known station.
WITH stations AS (
    SELECT fields.uic_code AS station_id, coalesce(fields.alias_libelle_noncontraint, 'NOT_A_STATION') AS station_name
    FROM station_records
    WHERE fields.uic_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fields.uic_code ORDER BY recordid) = 1
),
losses AS (
    SELECT * FROM loss_reports
    WHERE coalesce(station_id, 'NOT_A_STATION') = 'NOT_A_STATION'
       OR station_id IN (SELECT fields.uic_code FROM station_records)
),
found AS (
    SELECT * FROM found_objects
    WHERE coalesce(station_id, 'NOT_A_STATION') = 'NOT_A_STATION'
       OR station_id IN (SELECT fields.uic_code FROM station_records)
),
events AS (
    SELECT station_id, date_and_time AS instant, 'loss' AS event FROM losses
    UNION ALL SELECT station_id, date_and_time, 'find' FROM found
    UNION ALL SELECT station_id, if(recovery_date < date_and_time, date_and_time, recovery_date), 'recovery' FROM found
)
SELECT timezone('Europe/Paris', instant)::DATE AS day, coalesce(e.station_id, 'NOT_A_STATION') AS station_id,
       coalesce(s.station_name, 'NOT_A_STATION') AS station_name, count(*) FILTER (event = 'loss') AS losses,
       count(*) FILTER (event = 'find') AS found, count(*) FILTER (event = 'recovery') AS recovered
FROM events e LEFT JOIN stations s ON s.station_id = e.station_id AND s.station_id <> 'NOT_A_STATION'
WHERE instant IS NOT NULL
GROUP BY 1, 2, 3
