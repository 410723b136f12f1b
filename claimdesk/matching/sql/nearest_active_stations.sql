-- Each located station's three nearest stations with found objects, from all distances.
WITH stations AS (
    SELECT fields.uic_code AS station_id, fields.wgs_84 AS place
    FROM station_records
    WHERE fields.uic_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fields.uic_code ORDER BY recordid) = 1
),
points AS (
    SELECT station_id, radians(place[1]) AS lat, radians(place[2]) AS lon
    FROM stations
    WHERE len(place) = 2 AND isfinite(place[1]) AND isfinite(place[2])
),
active AS (
    SELECT station_id, lat, lon, count(*) AS found, 100 * count(recovery_date) / count(*) AS recovery_rate
    FROM points JOIN found_objects USING (station_id)
    GROUP BY ALL
),
distances AS (
    SELECT a.station_id, b.station_id AS active_station_id, b.found, b.recovery_rate,
           2 * 6371 * asin(sqrt(least(
               pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2), 1
           ))) AS distance_km
    FROM points a, active b
)
SELECT station_id, (row_number() OVER (PARTITION BY station_id ORDER BY distance_km, active_station_id))::INT AS rank,
       active_station_id, distance_km, found, recovery_rate
FROM distances
QUALIFY rank <= 3
