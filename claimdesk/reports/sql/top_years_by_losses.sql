-- The ten years with the most declared losses.
WITH losses AS (
    SELECT * FROM loss_reports
    WHERE coalesce(station_id, 'NOT_A_STATION') = 'NOT_A_STATION'
       OR station_id IN (SELECT fields.uic_code FROM station_records)
)
SELECT year(timezone('Europe/Paris', date_and_time))::INT AS year, count(*) AS count
FROM losses
GROUP BY 1
ORDER BY 2 DESC, 1 NULLS LAST
LIMIT 10
