-- An hour by weekday grid of losses for each object type.
WITH dated AS (
    SELECT property_type, timezone('Europe/Paris', date_and_time) AS clock
    FROM loss_reports
    WHERE date_and_time IS NOT NULL
),
grid AS (
    SELECT property_type, count(*) AS total, unnest(range(24))::INT AS hour FROM dated GROUP BY property_type
)
SELECT g.property_type, g.hour,
       count(*) FILTER (isodow(clock) = 1) AS mon,
       count(*) FILTER (isodow(clock) = 2) AS tue,
       count(*) FILTER (isodow(clock) = 3) AS wed,
       count(*) FILTER (isodow(clock) = 4) AS thu,
       count(*) FILTER (isodow(clock) = 5) AS fri,
       count(*) FILTER (isodow(clock) = 6) AS sat,
       count(*) FILTER (isodow(clock) = 7) AS sun,
       count(clock) / total AS share
FROM grid g LEFT JOIN dated d ON d.property_type IS NOT DISTINCT FROM g.property_type AND hour(clock) = g.hour
GROUP BY g.property_type, g.hour, total
