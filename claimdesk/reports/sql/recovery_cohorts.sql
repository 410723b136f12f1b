-- Monthly cohorts of found objects, with the shares recovered within a day, a week and thirty days.
WITH objects AS (
    SELECT *, (epoch_us(recovery_date) - epoch_us(date_and_time)) / 3600e6 AS hours
    FROM found_objects
    WHERE date_and_time IS NOT NULL
)
SELECT date_trunc('month', timezone('Europe/Paris', date_and_time))::DATE AS month_start, property_type,
       count(*) AS found,
       count(*) FILTER (hours <= 24) / count(*) AS within_1_day,
       count(*) FILTER (hours <= 168) / count(*) AS within_7_days,
       count(*) FILTER (hours <= 720) / count(*) AS within_30_days,
       epoch_us((SELECT max(date_and_time) FROM objects)) - epoch_us(max(date_and_time)) >= 720 * 3600e6 AS complete
FROM objects
GROUP BY 1, 2
