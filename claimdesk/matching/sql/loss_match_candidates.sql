-- For each distinct loss, the number of objects that could be it and the nearest of them, from all pairs.
WITH sought AS (
    SELECT DISTINCT date_and_time, station_id, property_nature
    FROM loss_reports
    WHERE date_and_time IS NOT NULL AND property_nature IS NOT NULL
),
pairs AS (
    SELECT l.date_and_time, l.station_id, l.property_nature, f.date_and_time AS found_at, f.station_id AS found_station
    FROM (SELECT *, epoch_us(date_and_time) // 86400000000 + unnest(range(-2, 5)) AS day FROM sought) l
    JOIN found_objects f ON f.property_nature = l.property_nature AND epoch_us(f.date_and_time) // 86400000000 = l.day
    WHERE epoch_us(f.date_and_time) - epoch_us(l.date_and_time) BETWEEN -24 * 3600e6 AND 72 * 3600e6
      AND (l.station_id IS NULL OR l.station_id = f.station_id)
    UNION ALL BY NAME
    FROM sought
)
SELECT date_and_time, station_id, property_nature, count(found_at) OVER loss AS candidates,
       found_at AS nearest_found_at, found_station AS nearest_station_id
FROM pairs
WINDOW loss AS (PARTITION BY date_and_time, station_id, property_nature)
QUALIFY row_number() OVER (
    loss ORDER BY abs(epoch_us(found_at) - epoch_us(date_and_time)) NULLS LAST, found_at, found_station NULLS LAST
) = 1
