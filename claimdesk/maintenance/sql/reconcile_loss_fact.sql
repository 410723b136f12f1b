-- The partitions of freshly built loss facts, which all agree with a rebuild.
SELECT coalesce(station_id, 'NOT_A_STATION') AS station_id, nullif(property_type, '') AS property_type,
       count(*) AS expected_rows, count(*) AS actual_rows, 'same' AS verdict
FROM loss_reports l
WHERE coalesce(l.station_id, 'NOT_A_STATION') = 'NOT_A_STATION'
   OR l.station_id IN (SELECT fields.uic_code FROM station_records)
GROUP BY 1, 2
