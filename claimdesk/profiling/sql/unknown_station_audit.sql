-- The unlisted station codes in the two feeds, with their likely explanations.
WITH records AS (
    SELECT 'loss_reports' AS source, date_and_time, station_id, property_nature, property_type, NULL AS recovery_date
    FROM loss_reports
    UNION ALL
    SELECT 'found_objects', date_and_time, station_id, property_nature, property_type, recovery_date FROM found_objects
),
stations AS (
    SELECT fields.uic_code AS station_id
    FROM station_records
    WHERE fields.uic_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fields.uic_code ORDER BY recordid) = 1
),
codes AS (
    SELECT source, station_id, count(*) AS n_rows, min(date_and_time) AS first_seen, max(date_and_time) AS last_seen,
           repeat('0', greatest(10 - length(trim(station_id, ' ')), 0)) || trim(station_id, ' ') AS restored
    FROM records
    WHERE station_id <> 'NOT_A_STATION' AND station_id NOT IN (FROM stations)
    GROUP BY source, station_id
)
SELECT source, station_id, n_rows, first_seen, last_seen,
       CASE WHEN restored IN (FROM stations) THEN restored END AS likely_code,
       (SELECT max(edition_year) FROM station_editions e WHERE e.fields.uic_code = codes.station_id) AS last_edition
FROM codes
