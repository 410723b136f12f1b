-- What reopening the four stored tables must show.
WITH instants AS (
    SELECT date_and_time FROM loss_reports
    UNION SELECT date_and_time FROM found_objects
    UNION SELECT recovery_date FROM found_objects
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
)
SELECT 'stations' AS table_name, count(*) + 1 AS row_count, 1::BIGINT AS n_partitions,
       NULL::BIGINT AS rows_without_station, NULL::BIGINT AS rows_without_time
FROM station_records
UNION ALL
SELECT 'time', count(*), count(DISTINCT coalesce(strftime(timezone('Europe/Paris', date_and_time), '%Y-%m'), '')),
       NULL, NULL
FROM instants
UNION ALL
SELECT 'loss_declaration', count(*),
       count(DISTINCT (coalesce(station_id, 'NOT_A_STATION'), coalesce(property_type, ''))),
       0, count(*) - count(date_and_time)
FROM losses
UNION ALL
SELECT 'declared_and_found', count(*),
       count(DISTINCT (coalesce(station_id, 'NOT_A_STATION'), coalesce(property_type, ''))),
       0, count(*) - count(date_and_time)
FROM found
