-- The natural keys that several found objects share.
SELECT date_and_time, station_id, property_nature, property_type, count(*) AS n_rows,
       count(DISTINCT row(recovery_date, station_name, recording_type)) AS n_variants,
       count(recovery_date) AS n_recovered
FROM found_objects
GROUP BY ALL
HAVING count(*) > 1
