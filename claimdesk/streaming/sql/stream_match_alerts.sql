-- For each distinct loss, the first object of its station and nature within three days, from all pairs.
SELECT l.date_and_time, station_id, property_nature, min(f.date_and_time) AS first_found_at
FROM (SELECT DISTINCT date_and_time, station_id, property_nature FROM loss_reports) l
JOIN found_objects f USING (station_id, property_nature)
WHERE epoch_us(f.date_and_time) - epoch_us(l.date_and_time) BETWEEN 0 AND 72 * 3600e6
GROUP BY 1, 2, 3
