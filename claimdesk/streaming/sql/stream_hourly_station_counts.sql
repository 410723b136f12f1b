-- Losses per station and UTC hour, of the rows that came at most thirty days late.
SELECT coalesce(station_id, 'NOT_A_STATION') AS station_id,
       to_timestamp(floor(epoch(date_and_time) / 3600) * 3600) AS hour_start, count(*) AS losses
FROM loss_reports
WHERE export_date - timezone('Europe/Paris', date_and_time)::DATE BETWEEN 0 AND 30
GROUP BY 1, 2
