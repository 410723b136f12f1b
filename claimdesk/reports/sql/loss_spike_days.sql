-- The days on which a station has far more losses than in the 28 days before.
WITH days AS (
    SELECT coalesce(station_id, 'NOT_A_STATION') AS station_id, timezone('Europe/Paris', date_and_time)::DATE AS day,
           count(*) AS losses
    FROM loss_reports
    WHERE date_and_time IS NOT NULL
    GROUP BY 1, 2
)
SELECT d.station_id, d.day, d.losses, coalesce(sum(p.losses), 0)::BIGINT AS previous_28_days,
       28 * d.losses / nullif(previous_28_days, 0) AS times_usual
FROM days d LEFT JOIN days p ON p.station_id = d.station_id AND p.day BETWEEN d.day - 28 AND d.day - 1
WHERE d.losses >= 5 AND d.day >= (SELECT min(day) FROM days) + 28
GROUP BY 1, 2, 3
HAVING 28 * d.losses > 3 * previous_28_days
