-- Per object type, the Kaplan-Meier share of objects that still wait after each day.
WITH ending AS (
    SELECT max(greatest(date_and_time, recovery_date)) FROM found_objects
),
ages AS (
    SELECT property_type,
           greatest(epoch_us(coalesce(recovery_date, (FROM ending))) - epoch_us(date_and_time), 0) // 86400000000
               AS age,
           count(*) AS objects, count(recovery_date) AS recovered
    FROM found_objects
    WHERE date_and_time IS NOT NULL
    GROUP BY 1, 2
),
steps AS (
    SELECT property_type, age::INT AS age_days,
           (sum(objects) OVER (PARTITION BY property_type ORDER BY age DESC))::BIGINT AS at_risk, recovered
    FROM ages
)
SELECT *, product(1 - recovered / at_risk) OVER (PARTITION BY property_type ORDER BY age_days) AS share_waiting
FROM steps
WHERE recovered > 0
