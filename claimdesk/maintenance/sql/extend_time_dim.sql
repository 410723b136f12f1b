-- The members that found-object updates add to the time dimension.
WITH instants AS (
    SELECT date_and_time FROM loss_reports
    UNION SELECT date_and_time FROM found_objects
    UNION SELECT recovery_date FROM found_objects
),
added AS (
    (SELECT date_and_time FROM found_updates UNION SELECT recovery_date FROM found_updates)
    EXCEPT FROM instants
)
SELECT date_and_time, hour(clock)::INT AS hour, day(clock)::INT AS day, week(clock)::INT AS week,
       month(clock)::INT AS month, year(clock)::INT AS year, strftime(clock, '%a') AS weekday
FROM (SELECT date_and_time, timezone('Europe/Paris', date_and_time) AS clock FROM added)
