-- The completeness and lateness of each daily export.
WITH stations AS (
    SELECT fields.uic_code AS station_id
    FROM station_records
    WHERE fields.uic_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fields.uic_code ORDER BY recordid) = 1
),
lagged AS (
    SELECT * REPLACE (coalesce(station_id, 'NOT_A_STATION') AS station_id),
           export_date - timezone('Europe/Paris', date_and_time)::DATE AS lag_days
    FROM loss_reports
)
SELECT export_date, count(*) AS n_rows,
       count(*) FILTER (
           date_and_time IS NULL OR property_nature IS NULL OR property_type IS NULL OR recording_type IS NULL
       ) AS n_missing_required,
       count(*) FILTER (station_id = 'NOT_A_STATION') AS n_no_station,
       count(*) FILTER (station_id <> 'NOT_A_STATION' AND station_id NOT IN (FROM stations)) AS n_unknown_station,
       count(*) FILTER (lag_days > 1) AS n_late, max(lag_days)::INT AS max_lag_days
FROM lagged
GROUP BY export_date
