-- Exact percentiles of the owners' waits at each station.
WITH delays AS (
    SELECT *, greatest((floor(epoch(recovery_date)) - floor(epoch(date_and_time))) / 3600, 0) AS hours
    FROM found_objects
    WHERE date_and_time IS NOT NULL AND recovery_date IS NOT NULL
),
ranked AS (
    SELECT coalesce(station_id, 'NOT_A_STATION') AS station, hours, count(*) OVER (PARTITION BY station) AS n,
           row_number() OVER (PARTITION BY station ORDER BY hours) AS place
    FROM delays
)
SELECT station AS station_id, count(*) AS recovered,
       min(hours) FILTER (100 * place >= 50 * n) AS p50_hours,
       min(hours) FILTER (100 * place >= 90 * n) AS p90_hours,
       min(hours) FILTER (100 * place >= 99 * n) AS p99_hours,
       max(hours) AS max_hours
FROM ranked
GROUP BY station
