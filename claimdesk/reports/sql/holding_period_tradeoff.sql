-- Recoveries kept and forgone, and days on the shelf, per object type and holding period.
WITH seconds AS (
    SELECT property_type, floor(epoch(date_and_time)) AS came, floor(epoch(recovery_date)) AS went FROM found_objects
),
objects AS (
    SELECT property_type, if(went < came, 0, went - came) / 86400 AS wait_days
    FROM seconds
    WHERE (SELECT max(came) FROM seconds) - came >= 90 * 86400
)
SELECT property_type, holding_days, count(*) AS found,
       count(*) FILTER (wait_days <= holding_days) AS recovered_in_time,
       count(*) FILTER (wait_days > holding_days) AS forgone,
       avg(if(wait_days <= holding_days, wait_days, holding_days)) AS mean_shelf_days
FROM (SELECT *, unnest([7, 14, 30, 60, 90]) AS holding_days FROM objects)
GROUP BY property_type, holding_days
