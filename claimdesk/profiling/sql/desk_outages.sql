-- The runs of days without a found object whose chance, given the desk's 90 days before, is below 0.001.
WITH listed AS (
    SELECT fields.uic_code FROM station_records WHERE fields.uic_code IS NOT NULL
),
resolved AS (
    SELECT * REPLACE (
        CASE WHEN station_id IN (FROM listed) THEN station_id
             WHEN restored IN (FROM listed) THEN restored
             ELSE 'NOT_A_STATION' END AS station_id
    )
    FROM (SELECT *, repeat('0', 10 - length(trim(station_id, ' '))) || trim(station_id, ' ') AS restored
          FROM found_objects)
),
days AS (
    SELECT DISTINCT station_id, timezone('Europe/Paris', date_and_time)::DATE AS day
    FROM resolved
    WHERE station_id <> 'NOT_A_STATION' AND date_and_time IS NOT NULL
),
runs AS (
    SELECT station_id, d.day + 1 AS first_day,
           coalesce(min(other.day) FILTER (other.day > d.day) - 1, (SELECT max(day) FROM days)) AS last_day,
           max(other.day) = d.day AS ongoing,
           count(*) FILTER (d.day - other.day BETWEEN 0 AND 89) AS active_days_before,
           least(d.day - min(other.day) + 1, 90)::INT AS days_before
    FROM days d JOIN days other USING (station_id)
    GROUP BY station_id, d.day
)
SELECT *, (last_day - first_day + 1)::INT AS n_days,
       exp(lgamma(days_before - active_days_before + 1 + n_days) - lgamma(days_before - active_days_before + 1)
           + lgamma(days_before) - lgamma(days_before + n_days)) AS chance
FROM runs
WHERE chance < 0.001
