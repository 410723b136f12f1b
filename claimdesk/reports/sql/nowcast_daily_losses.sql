-- The chain ladder on daily losses, with each lag's factor taken from the whole triangle.
WITH cells AS (
    SELECT coalesce(station_id, 'NOT_A_STATION') = 'NOT_A_STATION' AS on_board,
           timezone('Europe/Paris', date_and_time)::DATE AS day, export_date, count(*) AS n
    FROM loss_reports
    WHERE date_and_time IS NOT NULL
    GROUP BY ALL
),
triangle AS (
    SELECT *, export_date - day AS lag, max(export_date) OVER () - day AS age FROM cells
),
factors AS (
    SELECT on_board, l.lag, sum(if(t.lag < l.lag, n, 0)) / sum(n) AS came_sooner
    FROM (SELECT DISTINCT on_board, lag FROM triangle) l JOIN triangle t USING (on_board)
    WHERE l.lag BETWEEN t.lag AND t.age
    GROUP BY on_board, l.lag
),
days AS (
    SELECT day, on_board, age, sum(n)::BIGINT AS reported FROM triangle GROUP BY ALL
)
SELECT day, d.on_board, reported, coalesce(product(came_sooner), 1) AS share_reported,
       reported / nullif(share_reported, 0) AS expected_losses
FROM days d LEFT JOIN factors f ON f.on_board = d.on_board AND f.lag > d.age
GROUP BY day, d.on_board, reported
