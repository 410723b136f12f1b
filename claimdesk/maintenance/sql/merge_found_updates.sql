-- The found objects after the latest update of each natural key has been applied.
WITH latest AS (
    SELECT * FROM found_updates
    QUALIFY row_number() OVER (
        PARTITION BY date_and_time, station_id, property_nature, property_type
        ORDER BY published_at DESC, update_id DESC
    ) = 1
),
merged AS (
    SELECT s.date_and_time, s.station_id, s.property_nature, s.property_type,
           if(u.update_id IS NULL, s.recovery_date, u.recovery_date) AS recovery_date,
           if(u.update_id IS NOT NULL AND u.recovery_date IS DISTINCT FROM s.recovery_date,
              'updated', 'unchanged') AS change
    FROM found_objects s LEFT JOIN latest u
        ON s.date_and_time IS NOT DISTINCT FROM u.date_and_time
        AND s.station_id IS NOT DISTINCT FROM u.station_id
        AND s.property_nature IS NOT DISTINCT FROM u.property_nature
        AND s.property_type IS NOT DISTINCT FROM u.property_type
    UNION ALL
    SELECT date_and_time, station_id, property_nature, property_type, recovery_date, 'inserted'
    FROM latest u ANTI JOIN found_objects s
        ON s.date_and_time IS NOT DISTINCT FROM u.date_and_time
        AND s.station_id IS NOT DISTINCT FROM u.station_id
        AND s.property_nature IS NOT DISTINCT FROM u.property_nature
        AND s.property_type IS NOT DISTINCT FROM u.property_type
),
repaired AS (
    SELECT * REPLACE (
        CASE WHEN recovery_date < date_and_time THEN date_and_time ELSE recovery_date END AS recovery_date
    )
    FROM merged
)
SELECT date_and_time, station_id, property_nature, property_type, recovery_date,
       (floor(epoch(recovery_date)) - floor(epoch(date_and_time))) / 3600 AS delay_before_recovery, change
FROM repaired
