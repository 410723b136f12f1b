-- Recovery rate and mean delay per nature, per type and overall.
WITH objects AS (
    SELECT *, (floor(epoch(recovery_date)) - floor(epoch(date_and_time))) / 3600 AS hours FROM found_objects
)
SELECT CASE grouping(property_type, property_nature) WHEN 0 THEN 'nature' WHEN 1 THEN 'type' ELSE 'all' END AS level,
       property_type, property_nature, count(*) AS found, count(recovery_date) AS recovered,
       100 * count(recovery_date) / count(*) AS recovery_rate, avg(if(hours < 0, 0, hours)) AS mean_delay_hours
FROM objects
GROUP BY ROLLUP (property_type, property_nature)
HAVING count(*) > 0
