-- Each object's current update and state.
SELECT date_and_time, station_id, property_nature, property_type, update_id, published_at,
       CASE WHEN recovery_date < date_and_time THEN date_and_time ELSE recovery_date END AS recovery_date,
       CASE WHEN u.recovery_date IS NOT NULL THEN 'recovered'
            WHEN count(u.recovery_date) OVER same_object > 0 THEN 'withdrawn'
            ELSE 'held' END AS state,
       count(*) OVER same_object AS n_updates
FROM found_updates u
WINDOW same_object AS (PARTITION BY date_and_time, station_id, property_nature, property_type)
QUALIFY row_number() OVER (same_object ORDER BY published_at DESC, update_id DESC) = 1
