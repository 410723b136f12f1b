-- The unrecovered objects per station and type, with their chances of recovery at any greater age.
WITH ending AS (
    SELECT max(greatest(date_and_time, recovery_date)) FROM found_objects
),
listed AS (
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
objects AS (
    SELECT station_id, property_type, recovery_date,
           greatest(epoch_us(coalesce(recovery_date, (FROM ending))) - epoch_us(date_and_time), 0)
               // 86400000000 AS age
    FROM resolved
    WHERE date_and_time IS NOT NULL
),
steps AS (
    SELECT property_type, age,
           1 - count(recovery_date) / sum(count(*)) OVER (PARTITION BY property_type ORDER BY age DESC) AS stays
    FROM objects
    GROUP BY property_type, age
    QUALIFY stays < 1
),
shelves AS (
    SELECT station_id, property_type, age, count(*) AS n FROM objects WHERE recovery_date IS NULL GROUP BY ALL
),
chances AS (
    SELECT station_id, o.property_type, n, 1 - coalesce(product(stays ORDER BY s.age DESC), 1) AS chance
    FROM shelves o LEFT JOIN steps s ON s.property_type IS NOT DISTINCT FROM o.property_type AND s.age > o.age
    GROUP BY station_id, o.property_type, o.age, n
)
SELECT station_id, property_type, sum(n)::BIGINT AS held, sum(n * chance) AS expected_claims,
       sum(if(chance < 0.01, n, 0))::BIGINT AS disposable
FROM chances
GROUP BY station_id, property_type
