-- Losses, finds and recoveries per known station, year and object type.
WITH records AS (
    SELECT 'loss_reports' AS source, date_and_time, station_id, property_nature, property_type, NULL AS recovery_date
    FROM loss_reports
    UNION ALL
    SELECT 'found_objects', date_and_time, station_id, property_nature, property_type, recovery_date FROM found_objects
)
SELECT coalesce(station_id, 'NOT_A_STATION') AS station_id, year(timezone('Europe/Paris', date_and_time))::INT AS year,
       property_type,
       count(*) FILTER (source = 'loss_reports') AS losses, count(*) FILTER (source = 'found_objects') AS found,
       count(recovery_date) AS recovered, found / nullif(losses, 0) AS found_per_loss
FROM records
WHERE coalesce(station_id, 'NOT_A_STATION') = 'NOT_A_STATION'
   OR station_id IN (SELECT fields.uic_code FROM station_records)
GROUP BY 1, 2, 3
