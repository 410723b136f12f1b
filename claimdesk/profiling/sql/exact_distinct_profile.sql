-- The true numbers that the sketched profile of the two feeds estimates.
WITH records AS (
    SELECT 'loss_reports' AS source, date_and_time, station_id, property_nature, property_type, NULL AS recovery_date
    FROM loss_reports
    UNION ALL
    SELECT 'found_objects', date_and_time, station_id, property_nature, property_type, recovery_date FROM found_objects
),
periods AS (
    SELECT *, unnest([coalesce(year(timezone('Europe/Paris', date_and_time))::INT::VARCHAR, 'undated'), 'all'])
        AS period
    FROM records
)
SELECT source, period, count(*) AS n_rows, count(DISTINCT date_and_time) AS distinct_instants,
       count(DISTINCT station_id) AS distinct_stations, count(DISTINCT property_nature) AS distinct_natures,
       count(DISTINCT row(date_and_time, station_id, property_nature, property_type)) AS distinct_keys
FROM periods
GROUP BY ALL
