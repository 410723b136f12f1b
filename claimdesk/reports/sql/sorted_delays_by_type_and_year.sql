-- All waits of each object type and year in order, to hold estimated quantiles against.
WITH delays AS (
    SELECT *, greatest((floor(epoch(recovery_date)) - floor(epoch(date_and_time))) / 3600, 0) AS hours
    FROM found_objects
    WHERE date_and_time IS NOT NULL AND recovery_date IS NOT NULL
)
SELECT property_type, year(timezone('Europe/Paris', date_and_time))::INT AS year, list(hours ORDER BY hours) AS hours
FROM delays
GROUP BY 1, 2
