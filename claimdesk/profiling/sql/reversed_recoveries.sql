-- The objects recorded as recovered before they were found.
SELECT date_and_time, station_id, property_nature, property_type, recovery_date,
       (floor(epoch(date_and_time)) - floor(epoch(recovery_date))) / 3600 AS hours_early
FROM found_objects
WHERE recovery_date < date_and_time
