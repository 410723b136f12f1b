-- Objects in, objects out and the stock at each station, for every day with a movement.
WITH objects AS (
    SELECT coalesce(station_id, 'NOT_A_STATION') AS station_id, date_and_time,
           CASE WHEN recovery_date < date_and_time THEN date_and_time ELSE recovery_date END AS recovery_date
    FROM found_objects
    WHERE date_and_time IS NOT NULL
),
moves AS (
    SELECT station_id, date_and_time AS instant, 1 AS change FROM objects
    UNION ALL
    SELECT station_id, recovery_date, -1 FROM objects WHERE recovery_date IS NOT NULL
)
SELECT station_id, timezone('Europe/Paris', instant)::DATE AS day,
       count(*) FILTER (change > 0) AS came_in, count(*) FILTER (change < 0) AS went_out,
       (sum(sum(change)) OVER (PARTITION BY station_id ORDER BY day))::BIGINT AS in_stock
FROM moves
GROUP BY 1, 2
